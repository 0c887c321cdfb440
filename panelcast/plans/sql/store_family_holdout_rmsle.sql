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
), labelled AS (
  SELECT *, CASE WHEN date <= DATE '2017-07-01' THEN 'train' ELSE 'valid' END AS split FROM ranged
), fit AS (
  SELECT store_nbr, family,
         regr_slope(CASE WHEN split = 'train' THEN sales END, t) AS b,
         regr_intercept(CASE WHEN split = 'train' THEN sales END, t) AS a
  FROM labelled GROUP BY store_nbr, family
), scored AS (
  SELECT l.*, CASE WHEN a + b * t < 0 THEN 0.0 ELSE a + b * t END AS prediction
  FROM labelled l JOIN fit USING (store_nbr, family)
)
SELECT store_nbr, family, split, count(*) AS n_rows,
       sqrt(avg(pow(ln(1 + prediction) - ln(1 + sales), 2))) AS rmsle
FROM scored GROUP BY store_nbr, family, split
