-- One-row summary of the annual table.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
readings AS (
    SELECT *, try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, CASE WHEN regexp_matches(tavg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') OR lower(trim(tavg)) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN try_cast(tavg AS DOUBLE) END AS t
    FROM weather_daily
),
annual_counts AS (
    SELECT CAST(year(d) AS INTEGER) AS year,
           CAST(count(Patient_ID) AS BIGINT) AS total_cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized_cases,
           CAST(count(*) FILTER (WHERE Severity = 'High') AS BIGINT) AS severe_cases,
           CAST(count(*) FILTER (WHERE ICU_Admission = 'Yes') AS BIGINT) AS icu_cases
    FROM cases WHERE d IS NOT NULL GROUP BY 1
),
annual_means AS (
    SELECT CAST(year(d) AS INTEGER) AS year, avg(t) AS avg_temp FROM readings  GROUP BY 1
),
annual AS (
    SELECT c.year, c.total_cases, c.hospitalized_cases, c.severe_cases, c.icu_cases, m.avg_temp
    FROM annual_counts c JOIN annual_means m ON c.year = m.year
)
SELECT CAST(count(*) AS BIGINT) AS total_years,
       CAST(sum(total_cases) AS BIGINT) AS total_cases_all_years,
       CASE WHEN (avg(avg_temp)) IS NULL OR isnan(avg(avg_temp)) OR isinf(avg(avg_temp)) THEN (avg(avg_temp)) ELSE CAST(round(CAST(CAST((avg(avg_temp)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS avg_temperature,
       CASE WHEN (min(avg_temp)) IS NULL OR isnan(min(avg_temp)) OR isinf(min(avg_temp)) THEN (min(avg_temp)) ELSE CAST(round(CAST(CAST((min(avg_temp)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS min_temperature,
       CASE WHEN (max(avg_temp)) IS NULL OR isnan(max(avg_temp)) OR isinf(max(avg_temp)) THEN (max(avg_temp)) ELSE CAST(round(CAST(CAST((max(avg_temp)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS max_temperature,
       CAST(CASE WHEN (avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) IS NULL OR isnan(avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) OR isinf(avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) THEN (avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) ELSE CAST(round(CAST(CAST((avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS DECIMAL(23, 2)) AS avg_hospitalization_rate
FROM annual
