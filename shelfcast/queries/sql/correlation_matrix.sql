-- uses: model_rows
WITH named AS (
    SELECT store_nbr, family, month,
           unnest(['sales', 'oil_price', 'holiday_count']) AS name,
           unnest([sales, oil_price, holiday_count]) AS value
    FROM model_rows
), measured AS (
    SELECT a.name AS x, b.name AS y, count(*) AS row_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS r
    FROM named a
    JOIN named b USING (store_nbr, family, month)
    GROUP BY a.name, b.name
), pairs AS (
    SELECT x, unnest(['sales', 'oil_price', 'holiday_count']) AS y
    FROM (SELECT unnest(['sales', 'oil_price', 'holiday_count']) AS x)
)
SELECT x, y, coalesce(row_count, 0) AS row_count, r
FROM pairs
LEFT JOIN measured USING (x, y)
