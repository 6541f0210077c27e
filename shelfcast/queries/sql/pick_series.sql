-- uses: monthly_grid
SELECT store_nbr, family, month, sales_filled AS sales
FROM monthly_grid
WHERE store_nbr = 1
QUALIFY family = min(family) OVER ()
