{population}
, pop AS (
  SELECT id_year, population FROM snap_rec
  WHERE url = 'https://api.census-portal.example/v2/data?drilldowns=Nation&measures=Population'
), series AS (
  {clean_series_body}
)
SELECT s.series_id, s.year, s.period, s.value, p.population
FROM series s LEFT JOIN pop p ON s.year = p.id_year
