SELECT @day(date) AS date, type, locale, locale_name, description,
       coalesce(lower(transferred) IN ('true', '1', 't'), false)::INT AS transferred
FROM holiday_events
