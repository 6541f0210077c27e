SELECT @day(date) AS date, @number(dcoilwtico) AS oil_price
FROM oil_quotes
