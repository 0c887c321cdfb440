WITH long AS (
  SELECT 'ar1' AS series, t, ar1 AS value FROM ar_series
  UNION ALL SELECT 'ar2', t, ar2 FROM ar_series
), pairs AS (
  SELECT series, value, lag(value) OVER (PARTITION BY series ORDER BY t) AS prev FROM long
), fit AS (
  SELECT series, regr_slope(value, prev) AS slope, regr_intercept(value, prev) AS intercept,
         CASE WHEN regr_sxx(value, prev) * regr_syy(value, prev) > 0
              THEN regr_sxy(value, prev) / sqrt(regr_sxx(value, prev) * regr_syy(value, prev)) END AS correlation
  FROM pairs GROUP BY series
)
SELECT series, slope, intercept, correlation,
       CASE WHEN slope > 0 THEN 'persistent' WHEN slope < 0 THEN 'oscillating' END AS label
FROM fit
