-- uses: clean_sales
SELECT store_nbr, family, date_trunc('month', date)::DATE AS month, sum(sales) AS sales,
       count(*) AS row_count, sum(promo_count)::BIGINT AS promo_count_sum,
       (sum(promo_count) > 0)::INT AS promo_flag_any
FROM clean_sales
GROUP BY ALL
