-- uses: clean_sales
WITH winners AS (
    SELECT NULL::BIGINT AS id, date, store_nbr, family, sales, onpromotion,
           coalesce(onpromotion, 0) AS promo_count, (promo_count > 0)::INT AS promo_flag,
           revision_id
    FROM (
        SELECT * REPLACE (
            @day(date) AS date, @number(sales) AS sales, @whole(onpromotion) AS onpromotion
        )
        FROM sales_revisions
    )
    WHERE sales >= 0 AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, family ORDER BY received_at DESC, revision_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS revision_id
FROM clean_sales
ANTI JOIN winners USING (date, store_nbr, family)
UNION ALL
SELECT * FROM winners
