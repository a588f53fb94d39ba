-- The four fits on daily counts against the day's mean temperature.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
counts AS (
    SELECT d AS date,
           CAST(count(Patient_ID) AS BIGINT) AS total_cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized_cases,
           CAST(count(*) FILTER (WHERE Severity = 'High') AS BIGINT) AS severe_cases,
           CAST(count(*) FILTER (WHERE ICU_Admission = 'Yes') AS BIGINT) AS icu_cases
    FROM cases WHERE d IS NOT NULL GROUP BY 1
),
means AS (SELECT d AS date, avg(t) AS avg_temp FROM readings WHERE d IS NOT NULL GROUP BY 1),
daily AS (SELECT c.*, m.avg_temp FROM counts c LEFT JOIN means m ON c.date = m.date),
long AS (
    SELECT 'total_cases_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(total_cases AS DOUBLE) AS y FROM daily WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT 'hospitalized_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(hospitalized_cases AS DOUBLE) AS y FROM daily WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT 'severe_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(severe_cases AS DOUBLE) AS y FROM daily WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
    UNION ALL
    SELECT 'icu_model' AS model_name, CAST(avg_temp AS DOUBLE) AS x, CAST(icu_cases AS DOUBLE) AS y FROM daily WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
),
fit AS (
    SELECT model_name, CAST(count(*) AS BIGINT) AS n,
           CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) ELSE 0 END AS slope,
           CASE WHEN regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) ELSE avg(y) END AS intercept,
           regr_syy(y, x) AS sst
    FROM long GROUP BY model_name
),
scored AS (
    SELECT l.*, f.n, f.slope, f.intercept, f.sst, f.intercept + f.slope * l.x AS predicted
    FROM long l JOIN fit f ON l.model_name = f.model_name
),
metrics AS (
    SELECT model_name, n, slope, intercept,
           sqrt(sum(power(y - predicted, 2)) / n) AS rmse,
           1 - sum(power(y - predicted, 2)) / nullif(sst, 0) AS r2
    FROM scored GROUP BY model_name, n, slope, intercept, sst
)
SELECT model_name, n, slope, intercept, rmse, r2 FROM metrics
