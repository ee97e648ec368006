{population}
SELECT fetch_id, url, status, CASE WHEN status <> 200 THEN 'http_error' ELSE 'invalid_json' END AS outcome
FROM fetch_data WHERE status <> 200 OR NOT is_obj
