SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, day(d)::INT AS day_of_month, (dayofweek(d) + 1)::INT AS day_of_week
FROM (SELECT DISTINCT moment::DATE AS d FROM valid_times)
