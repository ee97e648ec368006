{clean_series}
, totals AS (
  SELECT series_id, year, CAST(SUM(value_exact) AS DOUBLE) AS total_value FROM clean GROUP BY series_id, year
), ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_value DESC, series_id ASC) AS INTEGER) AS rank,
         series_id, total_value
  FROM totals WHERE year IS NOT NULL AND total_value IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
