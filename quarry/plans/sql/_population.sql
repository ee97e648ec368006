-- Shared decoding of population API fetches (prefix of the population queries).
WITH fetches AS (
  SELECT fetch_id, url, fetched_at, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM population_feed
), fetch_data AS (
  SELECT *, CASE WHEN is_obj AND json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END AS n_data
  FROM fetches
), usable AS (
  SELECT * FROM fetch_data WHERE status = 200 AND n_data > 0
), snapshot AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), rec_raw AS (
  SELECT f.fetch_id, f.url, f.fetched_at, CAST(p.pos AS INTEGER) AS pos,
         json_extract(f.body, '$.data[' || p.pos || ']') AS rec
  FROM fetch_data f, LATERAL (SELECT UNNEST(range(CAST(f.n_data AS BIGINT))) AS pos) p
  WHERE f.status = 200 AND f.n_data > 0
), rec AS (
  SELECT fetch_id, url, fetched_at, pos,
    CASE WHEN json_type(coalesce(rec->'$."ID Nation"', rec->'$.IDNation')) = 'VARCHAR'
         THEN coalesce(rec->>'$."ID Nation"', rec->>'$.IDNation') END AS id_nation,
    CASE WHEN json_type(rec->'$.Nation') = 'VARCHAR' THEN trim(rec->>'$.Nation', ' ') END AS nation,
    CASE WHEN json_type(coalesce(rec->'$."ID Year"', rec->'$.IDYear')) IN ('BIGINT', 'UBIGINT')
         THEN CAST(coalesce(rec->>'$."ID Year"', rec->>'$.IDYear') AS BIGINT) END AS id_year,
    CASE WHEN json_type(rec->'$.Year') = 'VARCHAR' THEN rec->>'$.Year' END AS year,
    CASE WHEN json_type(rec->'$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(rec->>'$.Population' AS DOUBLE) END AS population,
    CASE WHEN json_type(coalesce(rec->'$."Slug Nation"', rec->'$.SlugNation')) = 'VARCHAR'
         THEN coalesce(rec->>'$."Slug Nation"', rec->>'$.SlugNation') END AS slug_nation
  FROM rec_raw
), snap_rec AS (
  SELECT r.* FROM rec r JOIN snapshot s USING (fetch_id)
)
