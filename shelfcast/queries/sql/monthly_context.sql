-- uses: monthly_sales, clean_stores, monthly_oil, monthly_holidays, monthly_transactions
SELECT store_nbr, family, month, sales, city, state, type AS store_type, cluster,
       oil_price, holiday_count, transactions
FROM monthly_sales
LEFT JOIN clean_stores USING (store_nbr)
LEFT JOIN monthly_oil USING (month)
LEFT JOIN monthly_holidays USING (month)
LEFT JOIN monthly_transactions USING (store_nbr, month)
