{clean_series}
, totals AS (
  SELECT series_id, year, CAST(SUM(value_exact) AS DOUBLE) AS total_value FROM clean GROUP BY series_id, year
)
SELECT series_id, year, total_value AS value FROM totals
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC NULLS LAST, year ASC NULLS LAST) = 1
