{clean_series}
, totals AS (
  SELECT series_id, CAST(year AS DOUBLE) AS x, CAST(SUM(value_exact) AS DOUBLE) AS y
  FROM clean WHERE year IS NOT NULL GROUP BY series_id, year
), m AS (
  SELECT series_id, COUNT(*) AS n_years, COVAR_POP(y, x) AS cxy, VAR_POP(x) AS vx, VAR_POP(y) AS vy,
         AVG(x) AS mx, AVG(y) AS my
  FROM totals WHERE y IS NOT NULL GROUP BY series_id
)
SELECT series_id, n_years, cxy / vx AS slope, my - (cxy / vx) * mx AS intercept,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m WHERE n_years >= 2
