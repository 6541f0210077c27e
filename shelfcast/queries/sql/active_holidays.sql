-- uses: clean_holidays
-- DuckDB upper-cases letter by letter, so the sharp s is expanded first.
SELECT * REPLACE (
    upper(replace(
        regexp_replace(type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'ß', 'ss'
    )) AS type
)
FROM clean_holidays
WHERE transferred = 0
