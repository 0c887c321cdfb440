WITH numbered AS (
  SELECT date, CAST(hardcover AS DOUBLE) AS hardcover, row_number() OVER (ORDER BY date) - 1 AS time
  FROM book_sales
)
SELECT date, time, hardcover,
       regr_intercept(hardcover, time) OVER () + regr_slope(hardcover, time) OVER () * time AS fitted
FROM numbered
