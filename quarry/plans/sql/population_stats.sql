{population}
SELECT AVG(population) AS mean_population, STDDEV_SAMP(population) AS stddev_population
FROM snap_rec
WHERE url = 'https://api.census-portal.example/v2/data?drilldowns=Nation&measures=Population'
  AND id_year BETWEEN 2013 AND 2018
