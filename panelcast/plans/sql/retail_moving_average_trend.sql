SELECT month, food_and_beverage,
       CASE WHEN count(food_and_beverage) OVER w >= 6 THEN avg(food_and_beverage) OVER w END AS trend
FROM retail_monthly
WINDOW w AS (ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
