-- uses: monthly_sales
SELECT *
FROM monthly_sales
WHERE store_nbr IS NOT NULL AND family IS NOT NULL AND month IS NOT NULL
