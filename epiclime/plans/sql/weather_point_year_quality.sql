-- Completeness of each point's readings per year.
WITH readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
)
SELECT point_id, CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT d) AS BIGINT) AS days,
       CAST(count(*) - count(DISTINCT d) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE t IS NOT NULL AND NOT isnan(t)) AS BIGINT) AS valid_tavg,
       CAST(count(*) FILTER (WHERE isnan(t)) AS BIGINT) AS nan_tavg,
       CAST(count(*) FILTER (WHERE tavg IS NULL) AS BIGINT) AS missing_tavg,
       CAST(count(*) FILTER (WHERE tavg IS NOT NULL AND t IS NULL) AS BIGINT) AS invalid_tavg
FROM readings WHERE d IS NOT NULL GROUP BY 1, 2
