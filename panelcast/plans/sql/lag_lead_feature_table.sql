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
)
SELECT family, date,
  lag(sales, 1) OVER w AS sales_lag_1, lag(sales, 2) OVER w AS sales_lag_2,
  lag(sales, 3) OVER w AS sales_lag_3, lag(sales, 4) OVER w AS sales_lag_4,
  lag(onpromotion, 1) OVER w AS promo_lag_1, onpromotion, lead(onpromotion, 1) OVER w AS promo_lead_1
FROM panel WINDOW w AS (PARTITION BY family ORDER BY date)
