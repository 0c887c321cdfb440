SELECT month, food_and_beverage, general_merchandise, clothing FROM retail_monthly
WHERE month = CAST(date_trunc('month', month) AS DATE) AND food_and_beverage IS NOT NULL
