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
), planned AS (
  SELECT family, min(date) AS first_date, max(date) AS last_date,
         CAST(count(DISTINCT date) AS INTEGER) AS horizon FROM promo_plan GROUP BY family
), origin AS (SELECT family, max(date) AS origin FROM panel GROUP BY family)
SELECT p.family, o.origin, p.first_date, p.last_date,
       CAST(p.first_date - o.origin AS INTEGER) AS lead_time, p.horizon
FROM planned p LEFT JOIN origin o USING (family)
