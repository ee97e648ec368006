{population}
SELECT fetch_id, url, fetched_at, pos, id_nation, nation, id_year, year, population, slug_nation FROM rec
