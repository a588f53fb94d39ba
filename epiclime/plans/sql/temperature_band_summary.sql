-- Years per temperature band with mean cases, hospitalizations and rate.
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
),
banded AS (SELECT *, CASE WHEN avg_temp < 8 THEN 'Frio (<8°C)' WHEN avg_temp >= 8 AND avg_temp < 16 THEN 'Moderado (8-16°C)' ELSE 'Calido (>16°C)' END AS temperature_category FROM annual)
SELECT temperature_category, CAST(count(*) AS BIGINT) AS years_count,
       CASE WHEN (avg(total_cases)) IS NULL OR isnan(avg(total_cases)) OR isinf(avg(total_cases)) THEN (avg(total_cases)) ELSE CAST(round(CAST(CAST((avg(total_cases)) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) END AS avg_cases,
       CASE WHEN (avg(hospitalized_cases)) IS NULL OR isnan(avg(hospitalized_cases)) OR isinf(avg(hospitalized_cases)) THEN (avg(hospitalized_cases)) ELSE CAST(round(CAST(CAST((avg(hospitalized_cases)) AS VARCHAR) AS DECIMAL(38, 18)), 0) AS DOUBLE) END AS avg_hospitalizations,
       CAST(CASE WHEN (avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) IS NULL OR isnan(avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) OR isinf(avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) THEN (avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) ELSE CAST(round(CAST(CAST((avg(CAST(hospitalized_cases AS DOUBLE) * 100 / nullif(total_cases, 0))) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS DECIMAL(23, 2)) AS avg_hospitalization_rate
FROM banded GROUP BY 1 ORDER BY avg_cases DESC, temperature_category
