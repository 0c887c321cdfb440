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
), chosen AS (
  SELECT family FROM (SELECT DISTINCT family FROM ranged) ORDER BY family LIMIT 6
)
SELECT family, date, sales, onpromotion FROM ranged WHERE family IN (SELECT family FROM chosen)
