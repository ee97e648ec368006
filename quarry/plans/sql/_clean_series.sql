-- Shared cleaning of landed series lines, as one SELECT.
SELECT
  trim(series_id, ' ') AS series_id,
  CASE WHEN regexp_full_match(t_year, '[0-9]+') THEN TRY_CAST(t_year AS INTEGER) END AS year,
  trim(period, ' ') AS period,
  CASE WHEN regexp_full_match(t_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(t_value AS DOUBLE) END AS value,
  CASE WHEN regexp_full_match(t_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(t_value AS DECIMAL(38, 9)) END AS value_exact,
  trim(footnote_codes, ' ') AS footnote_codes,
  file_name, line_no, year AS raw_year, value AS raw_value, period AS raw_period,
  t_year, t_value
FROM (SELECT *, trim(year, ' ') AS t_year, trim(value, ' ') AS t_value FROM series_obs) AS raw
