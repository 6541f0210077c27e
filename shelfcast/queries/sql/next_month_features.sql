-- uses: next_month_lags, monthly_oil, monthly_holidays
SELECT store_nbr, family, lags.month, oil_price, coalesce(holiday_count, 0) AS holiday_count,
       month(lags.month)::INT AS month_of_year,
       lags.* EXCLUDE (store_nbr, family, month, month_count)
FROM next_month_lags lags
ASOF LEFT JOIN monthly_oil ON lags.month >= monthly_oil.month
LEFT JOIN monthly_holidays ON lags.month = monthly_holidays.month
