-- uses: monthly_sales, monthly_transactions
SELECT *, CASE WHEN transactions > 0 THEN sales / transactions END AS sales_per_transaction
FROM (SELECT store_nbr, month, sum(sales) AS sales FROM monthly_sales GROUP BY ALL)
LEFT JOIN monthly_transactions USING (store_nbr, month)
WHERE store_nbr IS NOT NULL AND month IS NOT NULL
