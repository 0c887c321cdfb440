WITH events AS (
  SELECT date, description FROM holiday_events
  WHERE locale IN ('National', 'Regional') AND date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
)
SELECT DISTINCT description FROM events
