-- Per year: points reporting, rows, and days with a usable mean temperature.
WITH readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(DISTINCT point_id) AS BIGINT) AS points, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT d) FILTER (WHERE t IS NOT NULL AND NOT isnan(t)) AS BIGINT) AS valid_days
FROM readings WHERE d IS NOT NULL GROUP BY 1
