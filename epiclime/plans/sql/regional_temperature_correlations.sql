-- Per region, Pearson r of monthly case counts with the monthly mean temperature.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
regions AS (SELECT lower(trim(region)) AS rkey, min(region) AS region FROM weather_points GROUP BY 1),
mc AS (
    SELECT g.region, CAST(year(c.d) AS INTEGER) AS year, month(c.d) AS month, count(c.Patient_ID) AS cases
    FROM cases c JOIN regions g ON lower(trim(c.Region)) = g.rkey
    WHERE c.d IS NOT NULL GROUP BY 1, 2, 3
),
mt AS (
    SELECT p.region, CAST(year(r.d) AS INTEGER) AS year, month(r.d) AS month, avg(r.t) AS temp
    FROM readings r JOIN weather_points p ON r.point_id = p.point_id
    WHERE r.d IS NOT NULL AND r.t IS NOT NULL AND NOT isnan(r.t) GROUP BY 1, 2, 3
),
pairs AS (
    SELECT mc.region, CAST(mc.cases AS DOUBLE) AS cases, mt.temp
    FROM mc JOIN mt ON mc.region = mt.region AND mc.year = mt.year AND mc.month = mt.month
)
SELECT region, CAST(count(*) AS BIGINT) AS months, CASE WHEN regr_count(cases, temp) < 2 THEN NULL WHEN isnan(regr_sxx(cases, temp)) OR isnan(regr_syy(cases, temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(cases, temp) = 0 OR regr_syy(cases, temp) = 0 THEN NULL ELSE regr_sxy(cases, temp) / sqrt(regr_sxx(cases, temp) * regr_syy(cases, temp)) END AS correlation
FROM pairs GROUP BY 1
