{population}
, pop AS (
  SELECT id_year, arg_max(population, pos) AS population FROM snap_rec
  WHERE url = 'https://api.census-portal.example/v2/data?drilldowns=Nation&measures=Population'
    AND id_year IS NOT NULL
  GROUP BY id_year
), series AS (
  {clean_series_body}
), totals AS (
  SELECT series_id, year, CAST(SUM(value_exact) AS DOUBLE) AS total_value FROM series
  WHERE year IS NOT NULL GROUP BY series_id, year
)
SELECT t.series_id, t.year, t.total_value, p.population,
       CASE WHEN p.population <> 0 THEN t.total_value / p.population END AS per_capita
FROM totals t JOIN pop p ON t.year = p.id_year
