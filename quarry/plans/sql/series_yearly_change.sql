{clean_series}
, latest AS (
  SELECT file_name, series_id, year, period, value FROM clean
  WHERE year IS NOT NULL AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, series_id, year, period ORDER BY line_no DESC) = 1
)
SELECT l.file_name, l.series_id, l.year, l.period, l.value, p.value AS previous_value,
       l.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100 * (l.value - p.value) / p.value END AS pct_change
FROM latest l LEFT JOIN latest p
  ON p.file_name = l.file_name AND p.series_id IS NOT DISTINCT FROM l.series_id
 AND p.period = l.period AND p.year = l.year - 1
