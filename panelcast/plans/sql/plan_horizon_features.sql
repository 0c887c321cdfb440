WITH valid AS (
    SELECT DISTINCT * FROM store_sales
    WHERE family IS NOT NULL AND sales >= 0 AND NOT isnan(sales) AND coalesce(onpromotion, 0) >= 0
), cur AS (
    SELECT store_nbr, family, date, sales, onpromotion FROM valid
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY ingested_at DESC, id DESC) = 1
), spans AS (
    SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM cur GROUP BY ALL
), days AS (
    SELECT store_nbr, family, unnest(generate_series(lo, greatest(hi, DATE '2017-08-15'), INTERVAL 1 DAY))::DATE AS date, hi
    FROM spans
), daily AS (
    SELECT d.*, coalesce(c.sales, 0) AS sales,
           CASE WHEN c.date IS NULL THEN 0 ELSE c.onpromotion END AS onpromotion
    FROM days d LEFT JOIN cur c USING (store_nbr, family, date)
), recent AS (
    SELECT store_nbr, family, date + 16 AS date, sales AS lag_16,
           CASE WHEN count(*) OVER w7 = 7 THEN avg(sales) OVER w7 END AS mean_7,
           CASE WHEN count(*) OVER w14 = 14 THEN median(sales) OVER w14 END AS median_14,
           CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS std_7
    FROM daily
    WINDOW w7 AS (PARTITION BY store_nbr, family ORDER BY date ROWS 6 PRECEDING),
           w14 AS (PARTITION BY store_nbr, family ORDER BY date ROWS 13 PRECEDING)
), wanted AS (
    SELECT store_nbr, family, date, NULL::BIGINT AS plan_id, sales, onpromotion FROM daily WHERE date <= hi
    UNION ALL
    SELECT store_nbr, family, date, id, NULL, onpromotion FROM promo_plan
), kept_events AS (
    SELECT DISTINCT w.store_nbr, e.date AS event
    FROM (SELECT DISTINCT store_nbr FROM wanted) w LEFT JOIN stores s USING (store_nbr)
    JOIN holiday_events e ON e.locale = 'National' OR (e.locale = 'Regional' AND e.locale_name = s.state)
                          OR (e.locale = 'Local' AND e.locale_name = s.city)
), near AS (
    SELECT w.store_nbr, w.date, min(event - w.date) FILTER (event >= w.date) AS days_to_event,
           min(w.date - event) FILTER (event < w.date) AS days_since_event
    FROM (SELECT DISTINCT store_nbr, date FROM wanted) w JOIN kept_events USING (store_nbr)
    GROUP BY ALL
)
SELECT w.store_nbr, w.family, w.date, w.plan_id, w.sales, w.onpromotion, r.lag_16, r.mean_7, r.median_14, r.std_7,
       n.days_to_event::INTEGER AS days_to_event, n.days_since_event::INTEGER AS days_since_event, s.type, s.cluster
FROM wanted w LEFT JOIN recent r USING (store_nbr, family, date) LEFT JOIN near n USING (store_nbr, date)
LEFT JOIN stores s USING (store_nbr)
