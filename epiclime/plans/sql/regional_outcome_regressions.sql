-- The four fits per region on its yearly counts and temperature.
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
),
long AS (
    SELECT region, 'total_cases_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(total_cases AS DOUBLE) AS y FROM regional WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT region, 'hospitalized_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(hospitalized_cases AS DOUBLE) AS y FROM regional WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT region, 'severe_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(severe_cases AS DOUBLE) AS y FROM regional WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT region, 'icu_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(icu_cases AS DOUBLE) AS y FROM regional WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
),
fit AS (
    SELECT region, model_name, CAST(count(*) AS BIGINT) AS n,
           CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) ELSE 0 END AS slope,
           CASE WHEN regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) ELSE avg(y) END AS intercept,
           regr_syy(y, x) AS sst
    FROM long GROUP BY region, model_name
),
scored AS (
    SELECT l.*, f.n, f.slope, f.intercept, f.sst, f.intercept + f.slope * l.x AS predicted
    FROM long l JOIN fit f ON l.region = f.region AND l.model_name = f.model_name
),
metrics AS (
    SELECT region, model_name, n, slope, intercept,
           sqrt(sum(power(y - predicted, 2)) / n) AS rmse,
           1 - sum(power(y - predicted, 2)) / nullif(sst, 0) AS r2
    FROM scored GROUP BY region, model_name, n, slope, intercept, sst
)
SELECT region, model_name, n, slope, intercept, rmse, r2 FROM metrics
