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
  SELECT family, date, sales FROM panel WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), s AS (
  SELECT family, date,
    lag(sales, 1) OVER w AS b1, lag(sales, 2) OVER w AS b2, lag(sales, 3) OVER w AS b3,
    lag(sales, 4) OVER w AS b4, lag(sales, 5) OVER w AS b5,
    sales AS f0, lead(sales, 1) OVER w AS f1, lead(sales, 2) OVER w AS f2
  FROM ranged WINDOW w AS (PARTITION BY family ORDER BY date)
), c1 AS (SELECT * FROM s WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL
          AND b2 IS NOT NULL AND b3 IS NOT NULL AND b4 IS NOT NULL AND b5 IS NOT NULL),
c2 AS (SELECT * FROM s WHERE f0 IS NOT NULL AND b1 IS NOT NULL AND b2 IS NOT NULL AND b3 IS NOT NULL),
c3 AS (SELECT * FROM s WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL
          AND b1 IS NOT NULL AND b2 IS NOT NULL AND b3 IS NOT NULL AND b4 IS NOT NULL)
SELECT family, date, 'steps3_lags4_lead2' AS "case", kind, CAST("offset" AS INTEGER) AS "offset", value FROM (
  SELECT family, date, 'step' AS kind, 1 AS "offset", f0 AS value FROM c1
  UNION ALL SELECT family, date, 'step', 2, f1 FROM c1
  UNION ALL SELECT family, date, 'step', 3, f2 FROM c1
  UNION ALL SELECT family, date, 'lag', 2, b2 FROM c1
  UNION ALL SELECT family, date, 'lag', 3, b3 FROM c1
  UNION ALL SELECT family, date, 'lag', 4, b4 FROM c1
  UNION ALL SELECT family, date, 'lag', 5, b5 FROM c1)
UNION ALL
SELECT family, date, 'steps1_lags3_lead1', kind, CAST("offset" AS INTEGER), value FROM (
  SELECT family, date, 'step' AS kind, 1 AS "offset", f0 AS value FROM c2
  UNION ALL SELECT family, date, 'lag', 1, b1 FROM c2
  UNION ALL SELECT family, date, 'lag', 2, b2 FROM c2
  UNION ALL SELECT family, date, 'lag', 3, b3 FROM c2)
UNION ALL
SELECT family, date, 'steps3_lags4_lead1', kind, CAST("offset" AS INTEGER), value FROM (
  SELECT family, date, 'step' AS kind, 1 AS "offset", f0 AS value FROM c3
  UNION ALL SELECT family, date, 'step', 2, f1 FROM c3
  UNION ALL SELECT family, date, 'step', 3, f2 FROM c3
  UNION ALL SELECT family, date, 'lag', 1, b1 FROM c3
  UNION ALL SELECT family, date, 'lag', 2, b2 FROM c3
  UNION ALL SELECT family, date, 'lag', 3, b3 FROM c3
  UNION ALL SELECT family, date, 'lag', 4, b4 FROM c3)
