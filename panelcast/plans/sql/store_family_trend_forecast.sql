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
), ranged AS (
  SELECT store_nbr, family, date, sales, onpromotion,
         row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS t
  FROM daily WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), fit AS (
  SELECT store_nbr, family, regr_slope(sales, t) AS b, regr_intercept(sales, t) AS a,
         count(*) AS n, max(date) AS last FROM ranged GROUP BY store_nbr, family
), v AS (
  SELECT p.id, p.store_nbr, p.family, p.date,
         CASE WHEN f.n >= 2 THEN f.a + f.b * (f.n + (p.date - f.last)) END AS value
  FROM promo_plan p LEFT JOIN fit f ON p.store_nbr = f.store_nbr AND p.family = f.family
)
SELECT id, store_nbr, family, date, CASE WHEN value < 0 THEN 0.0 ELSE value END AS forecast FROM v
