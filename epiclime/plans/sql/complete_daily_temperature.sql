-- Daily temperatures per point; a missing day looks up its neighbours.
WITH rows AS (
    SELECT point_id, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d,
           CASE WHEN NOT isnan(try_cast(tavg AS DOUBLE)) THEN try_cast(tavg AS DOUBLE) END AS t, landed_at
    FROM weather_daily
),
valid AS (SELECT *, max(landed_at) OVER (PARTITION BY point_id, d) AS last FROM rows WHERE d IS NOT NULL AND t IS NOT NULL),
readings AS (SELECT point_id, d, avg(DISTINCT t) AS t FROM valid WHERE landed_at = last GROUP BY 1, 2),
days AS (
    SELECT point_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM readings GROUP BY 1
),
near AS (
    SELECT x.point_id, x.d, b.d AS d0, b.t AS t0, a.d AS d1, a.t AS t1
    FROM days x ASOF JOIN readings b ON x.point_id = b.point_id AND x.d >= b.d
    ASOF JOIN readings a ON x.point_id = a.point_id AND x.d <= a.d
)
SELECT point_id, d AS date, CASE WHEN d0 = d THEN t0 ELSE t0 + (t1 - t0) * (d - d0) / (d1 - d0) END AS tavg,
       d0 = d AS measured, CAST(CASE WHEN d0 = d THEN 0 ELSE d1 - d0 - 1 END AS INTEGER) AS gap_days
FROM near
