WITH valid AS (
    SELECT DISTINCT * FROM store_sales
    WHERE family IS NOT NULL AND sales >= 0 AND NOT isnan(sales) AND coalesce(onpromotion, 0) >= 0
), spans AS (
    SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM valid GROUP BY ALL
), panel AS (
    SELECT store_nbr, family, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date, lo FROM spans
), recent AS (
    SELECT p.store_nbr, p.family, p.date, k,
           coalesce(arg_max(v.sales, (v.ingested_at, v.id)), 0) AS final,
           coalesce(arg_max(v.sales, (v.ingested_at, v.id)) FILTER (v.ingested_at < p.date + INTERVAL 12 HOUR), 0) AS known
    FROM panel p CROSS JOIN range(1, 8) AS r(k)
    LEFT JOIN valid v ON v.store_nbr = p.store_nbr AND v.family = p.family AND v.date = p.date - k::INTEGER
    WHERE p.date - 7 >= p.lo
    GROUP BY ALL
)
SELECT p.store_nbr, p.family, p.date, max(known) FILTER (k = 1) AS known_lag_1, avg(known) AS known_mean_7,
       avg(final) AS final_mean_7, CASE WHEN count(k) > 0 THEN count(*) FILTER (known <> final) END::INTEGER AS n_changed
FROM panel p LEFT JOIN recent USING (store_nbr, family, date)
GROUP BY ALL
