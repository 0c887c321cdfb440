WITH valid AS (
  SELECT * FROM store_sales
  WHERE family IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
    AND (onpromotion IS NULL OR onpromotion >= 0)
), cur AS (
  SELECT store_nbr, family, date, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                                 ORDER BY ingested_at DESC, id DESC) AS rn
    FROM valid) WHERE rn = 1
), spans AS (
  SELECT store_nbr, family, min(date) AS f, max(date) AS l FROM cur GROUP BY store_nbr, family
), days AS (
  SELECT store_nbr, family, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
), daily AS (
  SELECT d.store_nbr, d.family, d.date, coalesce(c.sales, 0.0) AS sales,
         CASE WHEN c.sales IS NULL THEN 0 ELSE c.onpromotion END AS onpromotion
  FROM days d LEFT JOIN cur c USING (store_nbr, family, date)
), recent AS (
  SELECT store_nbr, family, ln(1 + greatest(sales, 0.0)) AS lg, coalesce(onpromotion, 0) > 0 AS promoted
  FROM daily WHERE date > DATE '2017-08-15' - INTERVAL 56 DAY AND date <= DATE '2017-08-15'
), res AS (
  SELECT family, promoted, lg - avg(lg) OVER (PARTITION BY store_nbr, family) AS res FROM recent
), s AS (
  SELECT family,
         count(*) FILTER (WHERE promoted) AS n_promoted,
         count(*) FILTER (WHERE NOT promoted) AS n_other,
         avg(res) FILTER (WHERE promoted) AS promoted_effect,
         avg(res) FILTER (WHERE NOT promoted) AS other_effect
  FROM res GROUP BY family
)
SELECT family, n_promoted, n_other, promoted_effect, other_effect, promoted_effect - other_effect AS lift FROM s
