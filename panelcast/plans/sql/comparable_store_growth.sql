WITH valid AS (
    SELECT DISTINCT * FROM store_sales
    WHERE family IS NOT NULL AND sales >= 0 AND NOT isnan(sales) AND coalesce(onpromotion, 0) >= 0
), cur AS (
    SELECT store_nbr, family, date, sales FROM valid
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY ingested_at DESC, id DESC) = 1
), days AS (
    SELECT unnest(generate_series(DATE '2017-01-01', DATE '2017-08-15', INTERVAL 1 DAY))::DATE AS day
), sides AS (
    SELECT store_nbr, family, day, sales AS after, 0.0 AS before, true AS later FROM cur JOIN days ON date = day
    UNION ALL
    SELECT store_nbr, family, day, 0.0, sales, false FROM cur JOIN days ON date = day - 364
), pairs AS (
    SELECT store_nbr, day, count(DISTINCT later) = 2 AS comparable FROM sides GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS month, state, family,
       coalesce(sum(after) FILTER (comparable), 0) AS sales,
       coalesce(sum(before) FILTER (comparable), 0) AS sales_before,
       coalesce(sum(after) FILTER (NOT comparable), 0) AS other_sales,
       coalesce(sum(before) FILTER (NOT comparable), 0) AS other_before,
       coalesce(sum(after) FILTER (comparable), 0) / nullif(coalesce(sum(before) FILTER (comparable), 0), 0) - 1 AS growth
FROM sides JOIN pairs USING (store_nbr, day) LEFT JOIN stores USING (store_nbr)
GROUP BY ALL
