-- Yearly outcome counts per matched region with the region's mean temperature.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
regions AS (SELECT lower(trim(region)) AS rkey, min(region) AS region FROM weather_points GROUP BY 1),
rcounts AS (
    SELECT CAST(year(d) AS INTEGER) AS year, lower(trim(Region)) AS rkey,
           CAST(count(Patient_ID) AS BIGINT) AS total_cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized_cases,
           CAST(count(*) FILTER (WHERE Severity = 'High') AS BIGINT) AS severe_cases,
           CAST(count(*) FILTER (WHERE ICU_Admission = 'Yes') AS BIGINT) AS icu_cases
    FROM cases WHERE d IS NOT NULL GROUP BY 1, 2
),
rtemps AS (
    SELECT p.region, CAST(year(r.d) AS INTEGER) AS year, avg(r.t) AS avg_temp
    FROM readings r JOIN weather_points p ON r.point_id = p.point_id
    WHERE r.d IS NOT NULL GROUP BY 1, 2
),
regional AS (
    SELECT c.year, g.region, c.total_cases, c.hospitalized_cases, c.severe_cases, c.icu_cases, t.avg_temp
    FROM rcounts c JOIN regions g ON c.rkey = g.rkey
    LEFT JOIN rtemps t ON t.region = g.region AND t.year = c.year
)
SELECT year, region, total_cases, hospitalized_cases, severe_cases, icu_cases, avg_temp FROM regional
