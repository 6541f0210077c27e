-- uses: model_rows, monthly_promotions
SELECT promo_flag_any, if(promo_flag_any = 1, 'Promo', 'No Promo') AS label,
       count(*) AS row_count, avg(model_rows.sales) AS mean_sales
FROM model_rows
JOIN monthly_promotions USING (store_nbr, family, month)
GROUP BY promo_flag_any
