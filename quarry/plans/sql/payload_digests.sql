SELECT url,
       arg_min(md5(coalesce(content, ''::BLOB)), (attempt, attempt_id)) AS md5_hex,
       arg_min(to_base64(unhex(md5(coalesce(content, ''::BLOB)))), (attempt, attempt_id)) AS md5_base64,
       arg_min(octet_length(coalesce(content, ''::BLOB)), (attempt, attempt_id)) AS n_bytes
FROM download_attempts WHERE status = 200 GROUP BY url
