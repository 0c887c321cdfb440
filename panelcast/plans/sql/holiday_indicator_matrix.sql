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
), events AS (
  SELECT date, description FROM holiday_events
  WHERE locale IN ('National', 'Regional') AND date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), dates AS (
  SELECT date FROM avg_series WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), names AS (SELECT DISTINCT description FROM events)
SELECT d.date, n.description,
       CAST(EXISTS (SELECT 1 FROM events e WHERE e.date = d.date AND e.description = n.description) AS INTEGER)
         AS indicator
FROM dates d CROSS JOIN names n
