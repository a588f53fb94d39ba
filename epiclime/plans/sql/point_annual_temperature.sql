-- Per point and year, count, mean, minimum and maximum of valid mean temperatures.
WITH readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
s AS (
    SELECT point_id, CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS valid_rows,
           avg(t) AS mean_tavg, min(t) AS min_tavg, max(t) AS max_tavg
    FROM readings WHERE d IS NOT NULL AND t IS NOT NULL AND NOT isnan(t) GROUP BY 1, 2
)
SELECT s.point_id, s.year, p.region, s.valid_rows, s.mean_tavg, s.min_tavg, s.max_tavg
FROM s LEFT JOIN weather_points p ON s.point_id = p.point_id
