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
), ins AS (
  SELECT date, 'in_sample' AS kind, row_number() OVER (ORDER BY date) AS t
  FROM avg_series WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
), last AS (SELECT max(date) AS last, count(*) AS n FROM ins),
fut AS (
  SELECT CAST(last + h * INTERVAL 1 DAY AS DATE) AS date, 'future' AS kind, n + h AS t
  FROM last, range(1, 91) AS r(h) WHERE last IS NOT NULL
), allrows AS (SELECT * FROM ins UNION ALL SELECT * FROM fut),
r AS (SELECT *, (day(date) - 1) / day(last_day(date)) AS frac FROM allrows)
SELECT date, kind, CAST(t AS BIGINT) AS t,
  CAST(((t - 1) % 7) = 1 AS INTEGER) AS s_2, CAST(((t - 1) % 7) = 2 AS INTEGER) AS s_3,
  CAST(((t - 1) % 7) = 3 AS INTEGER) AS s_4, CAST(((t - 1) % 7) = 4 AS INTEGER) AS s_5,
  CAST(((t - 1) % 7) = 5 AS INTEGER) AS s_6, CAST(((t - 1) % 7) = 6 AS INTEGER) AS s_7,
  sin(2 * pi() * 1 * frac) AS sin_1, cos(2 * pi() * 1 * frac) AS cos_1,
  sin(2 * pi() * 2 * frac) AS sin_2, cos(2 * pi() * 2 * frac) AS cos_2,
  sin(2 * pi() * 3 * frac) AS sin_3, cos(2 * pi() * 3 * frac) AS cos_3,
  sin(2 * pi() * 4 * frac) AS sin_4, cos(2 * pi() * 4 * frac) AS cos_4,
  dayofyear(date) = 1 AS new_year, CAST(day(date) AS INTEGER) AS day_of_month
FROM r
