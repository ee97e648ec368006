{clean_series}
SELECT series_id, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(*) AS n_rows,
       COUNT(DISTINCT CASE WHEN year IS NOT NULL AND period IS NOT NULL THEN (year, period) END) AS n_periods,
       SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_null_values,
       COUNT(DISTINCT file_name) AS n_files
FROM clean GROUP BY series_id
