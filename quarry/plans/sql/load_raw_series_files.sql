{raw_files}
, clean AS (
  {clean_series_body}
)
SELECT file_name, landing_id, line_no, series_id, year, period, value, footnote_codes
FROM clean JOIN current_files USING (file_name)
