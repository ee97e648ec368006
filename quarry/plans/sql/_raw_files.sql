-- Lines of the current version of every raw series file, under the name and with the columns of series_obs.
WITH current_files AS (
  SELECT file_name, landing_id, regexp_split_to_array(decode(content), '\r\n|\n|\r') AS lines FROM series_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1
), all_lines AS (
  SELECT file_name, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no FROM current_files
), filled AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
  FROM all_lines WHERE regexp_matches(line, '\S')
), series_obs AS (
  SELECT file_name, line_no, nullif(f[1], '') AS series_id, nullif(f[2], '') AS year, nullif(f[3], '') AS period,
         nullif(f[4], '') AS value, nullif(f[5], '') AS footnote_codes
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM filled WHERE place > 1)
)
