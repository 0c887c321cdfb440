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
  CASE WHEN count(sales) OVER p7 = 7 THEN avg(sales) OVER p7 END AS mean_7,
  CASE WHEN count(sales) OVER p14 = 14 THEN quantile_cont(sales, 0.5) OVER p14 END AS median_14,
  CASE WHEN count(sales) OVER p7 = 7 THEN stddev_samp(sales) OVER p7 END AS std_7,
  CASE WHEN count(onpromotion) OVER c7 = 7 THEN sum(onpromotion) OVER c7 END AS promo_sum_7,
  CASE WHEN count(sales) OVER c7 = 7 THEN avg(sales) OVER c7 END AS ma_7
FROM panel
WINDOW p7 AS (PARTITION BY family ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       p14 AS (PARTITION BY family ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       c7 AS (PARTITION BY family ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
