SELECT *, coalesce(onpromotion, 0) AS promo_count, (coalesce(onpromotion, 0) > 0)::INT AS promo_flag
FROM (
    SELECT id, @day(date) AS date, store_nbr, family,
           @number(sales) AS sales, @whole(onpromotion) AS onpromotion
    FROM daily_sales
)
WHERE sales >= 0
