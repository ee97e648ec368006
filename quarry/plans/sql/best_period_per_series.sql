{clean_series}
SELECT series_id, year, period, value FROM clean
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC NULLS LAST, year ASC NULLS LAST,
                           period ASC NULLS LAST, file_name ASC NULLS LAST, line_no ASC NULLS LAST) = 1
