SELECT store_nbr, family, date, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM store_sales GROUP BY store_nbr, family, date HAVING count(*) > 1
