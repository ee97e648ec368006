-- Each line of each version, cleaned under the version's landing_id in place of a file name.
WITH versions AS (
  SELECT *, CAST(landing_id AS VARCHAR) AS version_key, regexp_split_to_array(decode(content), '\r\n|\n|\r') AS lines,
         row_number() OVER (PARTITION BY file_name ORDER BY landed_at, landing_id) AS version
  FROM series_files
), all_lines AS (
  SELECT version_key, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no FROM versions
), filled AS (
  SELECT *, row_number() OVER (PARTITION BY version_key ORDER BY line_no) AS place
  FROM all_lines WHERE regexp_matches(line, '\S')
), series_obs AS (
  SELECT version_key AS file_name, line_no, nullif(f[1], '') AS series_id, nullif(f[2], '') AS year, nullif(f[3], '') AS period,
         nullif(f[4], '') AS value, nullif(f[5], '') AS footnote_codes
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM filled WHERE place > 1)
), clean AS (
  {clean_series_body}
), held AS (
  SELECT v.file_name, c.series_id, c.year, c.period, v.version, v.landing_id, v.landed_at, c.value
  FROM clean AS c JOIN versions AS v ON c.file_name = v.version_key
  WHERE c.year IS NOT NULL AND c.period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.landing_id, c.series_id, c.year, c.period ORDER BY c.line_no DESC) = 1
)
-- A figure starts where the version before does not hold it, and ends at the next version that does not.
SELECT h.file_name, h.series_id, h.year, h.period, h.landing_id, h.value, h.landed_at AS valid_from,
       (SELECT min(v.landed_at) FROM versions AS v
        WHERE v.file_name = h.file_name AND v.version > h.version AND NOT EXISTS (
          SELECT 1 FROM held AS s WHERE s.file_name = h.file_name AND s.version = v.version AND s.year = h.year
          AND s.period = h.period AND s.series_id IS NOT DISTINCT FROM h.series_id AND s.value IS NOT DISTINCT FROM h.value)) AS valid_to
FROM held AS h
WHERE NOT EXISTS (
  SELECT 1 FROM held AS b WHERE b.file_name = h.file_name AND b.version = h.version - 1 AND b.year = h.year
  AND b.period = h.period AND b.series_id IS NOT DISTINCT FROM h.series_id AND b.value IS NOT DISTINCT FROM h.value)
