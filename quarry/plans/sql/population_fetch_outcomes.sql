{population}
, outcomes AS (
  SELECT url, fetched_at, CASE
    WHEN status <> 200 THEN 'http_error'
    WHEN NOT is_obj THEN 'invalid_json'
    WHEN coalesce(n_data, 0) = 0 THEN 'no_records'
    ELSE 'landed' END AS outcome
  FROM fetch_data
)
SELECT url, outcome, COUNT(*) AS n_fetches, MAX(fetched_at) AS last_fetched_at FROM outcomes GROUP BY url, outcome
