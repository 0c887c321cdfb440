WITH valid AS (
  SELECT * FROM store_sales
  WHERE family IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
    AND (onpromotion IS NULL OR onpromotion >= 0)
), cur AS (
  SELECT store_nbr, family, date, sales, onpromotion, id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                                 ORDER BY ingested_at DESC, id DESC) AS rn
    FROM valid) WHERE rn = 1
), panel AS (
  SELECT family, date, avg(sales) AS sales, avg(onpromotion) AS onpromotion FROM cur GROUP BY family, date
), ranged AS (
  SELECT family, date, sales, onpromotion,
         row_number() OVER (PARTITION BY family ORDER BY date) AS t
  FROM panel WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), fit AS (
  SELECT family, regr_slope(sales, t) AS b, regr_intercept(sales, t) AS a,
         count(*) AS n, max(date) AS last FROM ranged GROUP BY family
)
SELECT family, date, 'actual' AS kind, sales AS value FROM ranged
UNION ALL
SELECT r.family, r.date, 'fitted', CASE WHEN a + b * t < 0 THEN 0.0 ELSE a + b * t END
FROM ranged r JOIN fit f USING (family)
UNION ALL
SELECT family, CAST(last + h * INTERVAL 1 DAY AS DATE), 'forecast',
       CASE WHEN a + b * (n + h) < 0 THEN 0.0 ELSE a + b * (n + h) END
FROM fit, range(1, 91) AS r(h)
