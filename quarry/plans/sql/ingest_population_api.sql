{population}
SELECT url, fetch_id, pos, id_nation, nation, id_year, year, population, slug_nation FROM snap_rec
