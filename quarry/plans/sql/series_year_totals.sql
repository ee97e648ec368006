{clean_series}
SELECT series_id, year, CAST(SUM(value_exact) AS DOUBLE) AS total_value, COUNT(*) AS n_rows
FROM clean GROUP BY series_id, year
