WITH valid AS (
  SELECT * FROM store_sales
  WHERE family IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
    AND (onpromotion IS NULL OR onpromotion >= 0)
), cur AS (
  SELECT store_nbr, family, date, sales, onpromotion, id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                                 ORDER BY ingested_at DESC, id DESC) AS rn
    FROM valid) WHERE rn = 1
), spans AS (
  SELECT store_nbr, family, min(date) AS f, max(date) AS l FROM cur GROUP BY store_nbr, family
), days AS (
  SELECT store_nbr, family, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
), daily AS (
  SELECT d.store_nbr, d.family, d.date,
         coalesce(c.sales, 0.0) AS sales,
         CASE WHEN c.sales IS NULL THEN 0 ELSE c.onpromotion END AS onpromotion,
         c.sales IS NOT NULL AS observed
  FROM days d LEFT JOIN cur c USING (store_nbr, family, date)
), pairs AS (
  SELECT store_nbr, family, sales, lag(sales) OVER (PARTITION BY store_nbr, family ORDER BY date) AS prev
  FROM daily
), fit AS (
  SELECT store_nbr, family, regr_count(sales, prev) AS n_pairs,
         regr_slope(sales, prev) AS slope,
         CASE WHEN regr_sxx(sales, prev) * regr_syy(sales, prev) > 0
              THEN regr_sxy(sales, prev) / sqrt(regr_sxx(sales, prev) * regr_syy(sales, prev)) END AS correlation
  FROM pairs GROUP BY store_nbr, family
)
SELECT store_nbr, family, n_pairs,
       CASE WHEN correlation IS NOT NULL THEN slope END AS slope, correlation,
       CASE WHEN correlation IS NOT NULL AND slope > 0 THEN 'persistent'
            WHEN correlation IS NOT NULL AND slope < 0 THEN 'oscillating' END AS label
FROM fit
