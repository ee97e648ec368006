{population}
, members AS (
  SELECT url, fetched_at, unnest(json_keys(rec)) AS key, rec FROM rec_raw WHERE json_type(rec) = 'OBJECT'
), typed AS (
  SELECT url, fetched_at, key, replace(trim(key), ' ', '') AS field, json_type(rec, '$."' || key || '"') AS kind FROM members
)
SELECT url, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       COUNT(*) AS n_values, COUNT(DISTINCT key) AS n_keys,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM typed GROUP BY ALL
