-- uses: clean_sales
SELECT store_nbr, family,
       count(*) FILTER (promo_flag = 1) AS promo_rows,
       count(*) FILTER (promo_flag = 0) AS plain_rows,
       avg(sales) FILTER (promo_flag = 1) AS promo_mean,
       avg(sales) FILTER (promo_flag = 0) AS plain_mean,
       promo_mean / nullif(plain_mean, 0) AS lift
FROM clean_sales
WHERE store_nbr IS NOT NULL AND family IS NOT NULL
GROUP BY store_nbr, family
