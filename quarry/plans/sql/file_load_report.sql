{clean_series}
, reasons AS (
  SELECT *, CASE
    WHEN raw_period IS NULL THEN 'short_line'
    WHEN t_year IS NOT NULL AND t_year <> '' AND year IS NULL THEN 'bad_year'
    WHEN t_value IS NOT NULL AND t_value <> '' AND value IS NULL THEN 'bad_value'
  END AS reason FROM clean
)
SELECT file_name, COUNT(*) AS n_rows, COUNT(DISTINCT line_no) AS n_lines,
       COUNT(*) - COUNT(DISTINCT line_no) AS n_repeated,
       SUM(CASE WHEN reason = 'short_line' THEN 1 ELSE 0 END) AS n_short,
       SUM(CASE WHEN reason IN ('bad_year', 'bad_value') THEN 1 ELSE 0 END) AS n_bad,
       MAX(line_no) AS max_line_no
FROM reasons GROUP BY file_name
