WITH valid AS (
  SELECT * FROM store_sales
  WHERE family IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales) AND sales >= 0
    AND (onpromotion IS NULL OR onpromotion >= 0)
), cur AS (
  SELECT store_nbr, family, date, sales, onpromotion, id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                                 ORDER BY ingested_at DESC, id DESC) AS rn
    FROM valid) WHERE rn = 1
), avg_series AS (
  SELECT date, avg(sales) AS sales, avg(onpromotion) AS onpromotion FROM cur GROUP BY date
), lagged AS (
  SELECT date, sales, lag(sales) OVER (ORDER BY date) AS lag_1 FROM avg_series
), kept AS (SELECT * FROM lagged WHERE lag_1 IS NOT NULL)
SELECT date, lag_1, sales,
       regr_intercept(sales, lag_1) OVER () + regr_slope(sales, lag_1) OVER () * lag_1 AS fitted
FROM kept
