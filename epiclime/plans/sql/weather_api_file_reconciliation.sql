-- Agreement of API and file temperatures per point and year, from the set of values of each day.
WITH best AS (
    SELECT max(struct_pack(requested_at, request_id)).request_id AS request_id
    FROM weather_payloads WHERE payload IS NOT NULL GROUP BY point_id, year
),
entries AS (
    SELECT p.point_id, unnest(from_json(p.payload, '{"data": [{"date": "VARCHAR", "tavg": "DOUBLE"}]}').data) AS e
    FROM weather_payloads p JOIN best b ON p.request_id = b.request_id
),
api AS (
    SELECT point_id, try_cast(regexp_extract(e.date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, list(DISTINCT e.tavg) AS temps
    FROM entries WHERE e.tavg IS NOT NULL AND NOT isnan(e.tavg) GROUP BY 1, 2
),
files AS (
    SELECT point_id, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, list(DISTINCT try_cast(tavg AS DOUBLE)) AS temps
    FROM weather_daily
    WHERE try_cast(tavg AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(tavg AS DOUBLE)) GROUP BY 1, 2
)
SELECT coalesce(a.point_id, f.point_id) AS point_id, CAST(year(coalesce(a.d, f.d)) AS INTEGER) AS year,
       count(a.d) AS api_days, count(f.d) AS file_days, count(*) FILTER (WHERE a.d = f.d) AS shared_days,
       count(*) FILTER (WHERE a.d = f.d AND NOT list_has_any(a.temps, f.temps)) AS changed_days
FROM (SELECT * FROM api WHERE d IS NOT NULL) a
FULL JOIN (SELECT * FROM files WHERE d IS NOT NULL) f ON a.point_id = f.point_id AND a.d = f.d GROUP BY 1, 2
