SELECT unnest(range(DATE '2020-01-01', DATE '2035-01-01', INTERVAL 1 DAY))::DATE AS date_day
