-- Weekly case and hospitalization counts per matched region.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
regions AS (SELECT lower(trim(region)) AS rkey, min(region) AS region FROM weather_points GROUP BY 1),
w AS (
    SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, lower(trim(Region)) AS rkey,
           CAST(count(Patient_ID) AS BIGINT) AS cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized
    FROM cases WHERE d IS NOT NULL GROUP BY 1, 2
)
SELECT w.week_start, g.region, w.cases, w.hospitalized FROM w JOIN regions g ON w.rkey = g.rkey
