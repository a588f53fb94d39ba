-- Typed daily weather rows with a valid date.
SELECT point_id, d AS date, CAST(year(d) AS INTEGER) AS year, tavg, tmin, tmax, prcp, wspd, pres, source_path, landed_at
FROM (
    SELECT point_id, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS tavg, CASE WHEN regexp_matches(tmin, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tmin)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tmin AS DOUBLE) END AS tmin, CASE WHEN regexp_matches(tmax, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tmax)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tmax AS DOUBLE) END AS tmax,
           CASE WHEN regexp_matches(prcp, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(prcp)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(prcp AS DOUBLE) END AS prcp, CASE WHEN regexp_matches(wspd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(wspd)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(wspd AS DOUBLE) END AS wspd, CASE WHEN regexp_matches(pres, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(pres)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(pres AS DOUBLE) END AS pres, source_path, landed_at
    FROM weather_daily
) WHERE d IS NOT NULL
