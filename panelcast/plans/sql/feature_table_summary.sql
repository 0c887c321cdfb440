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
), codes AS (
  SELECT family, CAST(row_number() OVER (ORDER BY family) - 1 AS INTEGER) AS family_code
  FROM (SELECT DISTINCT family FROM ranged)
), framed AS (
  SELECT family, date,
    lag(sales, 1) OVER w AS sales_lag_1, lag(sales, 2) OVER w AS sales_lag_2,
    lag(sales, 3) OVER w AS sales_lag_3, lag(sales, 4) OVER w AS sales_lag_4,
    sales AS y_step_1, lead(sales, 1) OVER w AS y_step_2, lead(sales, 2) OVER w AS y_step_3,
    lead(sales, 3) OVER w AS y_step_4, lead(sales, 4) OVER w AS y_step_5, lead(sales, 5) OVER w AS y_step_6,
    lead(sales, 6) OVER w AS y_step_7, lead(sales, 7) OVER w AS y_step_8, lead(sales, 8) OVER w AS y_step_9,
    lead(sales, 9) OVER w AS y_step_10, lead(sales, 10) OVER w AS y_step_11, lead(sales, 11) OVER w AS y_step_12,
    lead(sales, 12) OVER w AS y_step_13, lead(sales, 13) OVER w AS y_step_14, lead(sales, 14) OVER w AS y_step_15,
    lead(sales, 15) OVER w AS y_step_16
  FROM ranged WINDOW w AS (PARTITION BY family ORDER BY date)
), tbl AS (
  SELECT f.family, c.family_code, f.* EXCLUDE (family) FROM framed f JOIN codes c USING (family)
  WHERE sales_lag_4 IS NOT NULL AND y_step_16 IS NOT NULL
)
SELECT family, count(*) AS n_rows, 5 AS n_features, 16 AS n_steps FROM tbl GROUP BY family
