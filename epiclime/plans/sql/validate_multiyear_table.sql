-- Schema rows of the stored multi-year table with its row count.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
multiyear_counts AS (
    SELECT CAST(year(d) AS INTEGER) AS year,
           CAST(count(Patient_ID) AS BIGINT) AS total_cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized_cases,
           CAST(count(*) FILTER (WHERE Severity = 'Severe') AS BIGINT) AS severe_cases,
           CAST(count(*) FILTER (WHERE ICU_Admission = 'Yes') AS BIGINT) AS icu_cases
    FROM cases WHERE d IS NOT NULL GROUP BY 1
),
multiyear_means AS (
    SELECT CAST(year(d) AS INTEGER) AS year, avg(t) AS avg_temp FROM readings WHERE d IS NOT NULL AND t IS NOT NULL GROUP BY 1
),
multiyear AS (
    SELECT c.year, c.total_cases, c.hospitalized_cases, c.severe_cases, c.icu_cases, m.avg_temp
    FROM multiyear_counts c JOIN multiyear_means m ON c.year = m.year
),
cols(ordinal, column_name, data_type) AS (
    VALUES (1, 'year', 'int'), (2, 'total_cases', 'bigint'), (3, 'hospitalized_cases', 'bigint'),
           (4, 'severe_cases', 'bigint'), (5, 'icu_cases', 'bigint'), (6, 'avg_temp', 'double')
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM multiyear) AS row_count
FROM cols
