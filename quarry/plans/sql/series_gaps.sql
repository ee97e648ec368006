{clean_series}, observed AS (
  SELECT DISTINCT series_id, period[1] AS kind, CASE period[1] WHEN 'M' THEN 12 ELSE 4 END AS n,
         CAST(year AS BIGINT) * n + CAST(period[2:] AS INTEGER) - 1 AS place
  FROM clean
  WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])|Q0[1-4]') AND year IS NOT NULL AND value IS NOT NULL
), pairs AS (
  SELECT *, lead(place) OVER (PARTITION BY series_id, kind ORDER BY place) AS following FROM observed
)
SELECT series_id, CAST((place + 1) // n AS INTEGER) AS first_year, kind || lpad(CAST((place + 1) % n + 1 AS VARCHAR), 2, '0') AS first_period,
       CAST((following - 1) // n AS INTEGER) AS last_year, kind || lpad(CAST((following - 1) % n + 1 AS VARCHAR), 2, '0') AS last_period,
       following - place - 1 AS n_missing
FROM pairs WHERE following - place > 1
