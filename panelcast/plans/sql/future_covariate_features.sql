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
), both_rows AS (
  SELECT store_nbr, family, date, onpromotion, CAST(NULL AS BIGINT) AS id FROM daily
  UNION ALL SELECT store_nbr, family, date, onpromotion, id FROM promo_plan
), feats AS (
  SELECT id, lag(onpromotion) OVER w AS promo_lag_1, onpromotion, lead(onpromotion) OVER w AS promo_lead_1,
    CAST(CASE WHEN count(*) OVER c7 = 7 AND count(onpromotion) OVER c7 = 7
              THEN sum(onpromotion) OVER c7 END AS BIGINT) AS promo_sum_7
  FROM both_rows
  WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date),
         c7 AS (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT id, promo_lag_1, onpromotion, promo_lead_1, promo_sum_7 FROM feats WHERE id IS NOT NULL
