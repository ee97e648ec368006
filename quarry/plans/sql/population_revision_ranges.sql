{population}
SELECT url, id_year, COUNT(DISTINCT fetch_id) AS n_fetches, MIN(population) AS min_population,
       MAX(population) AS max_population,
       arg_max(population, (fetched_at, fetch_id, pos)) AS latest_population
FROM rec WHERE id_year IS NOT NULL GROUP BY url, id_year
