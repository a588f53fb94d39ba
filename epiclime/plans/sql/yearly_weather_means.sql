-- Yearly means of five readings, rounded to 2 places.
WITH w AS (
    SELECT try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS tavg, CASE WHEN regexp_matches(tmin, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tmin)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tmin AS DOUBLE) END AS tmin, CASE WHEN regexp_matches(tmax, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tmax)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tmax AS DOUBLE) END AS tmax,
           CASE WHEN regexp_matches(prcp, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(prcp)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(prcp AS DOUBLE) END AS prcp, CASE WHEN regexp_matches(wspd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(wspd)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(wspd AS DOUBLE) END AS wspd
    FROM weather_daily
)
SELECT CAST(year(d) AS INTEGER) AS year, CASE WHEN (avg(tavg)) IS NULL OR isnan(avg(tavg)) OR isinf(avg(tavg)) THEN (avg(tavg)) ELSE CAST(round(CAST(CAST((avg(tavg)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_tavg, CASE WHEN (avg(tmin)) IS NULL OR isnan(avg(tmin)) OR isinf(avg(tmin)) THEN (avg(tmin)) ELSE CAST(round(CAST(CAST((avg(tmin)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_tmin,
       CASE WHEN (avg(tmax)) IS NULL OR isnan(avg(tmax)) OR isinf(avg(tmax)) THEN (avg(tmax)) ELSE CAST(round(CAST(CAST((avg(tmax)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_tmax, CASE WHEN (avg(prcp)) IS NULL OR isnan(avg(prcp)) OR isinf(avg(prcp)) THEN (avg(prcp)) ELSE CAST(round(CAST(CAST((avg(prcp)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_prcp, CASE WHEN (avg(wspd)) IS NULL OR isnan(avg(wspd)) OR isinf(avg(wspd)) THEN (avg(wspd)) ELSE CAST(round(CAST(CAST((avg(wspd)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_wspd
FROM w WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
