-- Counts and double-arithmetic percentages by month and raw Region.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
rc AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, Region,
           CAST(count(Patient_ID) AS BIGINT) AS total_cases,
           CAST(count(*) FILTER (WHERE Hospitalized = 'Yes') AS BIGINT) AS hospitalized,
           CAST(count(*) FILTER (WHERE ICU_Admission = 'Yes') AS BIGINT) AS icu
    FROM cases WHERE d IS NOT NULL AND Region IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, Region, total_cases, hospitalized, icu,
       CASE WHEN (CAST(hospitalized AS DOUBLE) / nullif(total_cases, 0) * 100) IS NULL OR isnan(CAST(hospitalized AS DOUBLE) / nullif(total_cases, 0) * 100) OR isinf(CAST(hospitalized AS DOUBLE) / nullif(total_cases, 0) * 100) THEN (CAST(hospitalized AS DOUBLE) / nullif(total_cases, 0) * 100) ELSE CAST(round(CAST(CAST((CAST(hospitalized AS DOUBLE) / nullif(total_cases, 0) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS pct_hospitalized,
       CASE WHEN (CAST(icu AS DOUBLE) / nullif(total_cases, 0) * 100) IS NULL OR isnan(CAST(icu AS DOUBLE) / nullif(total_cases, 0) * 100) OR isinf(CAST(icu AS DOUBLE) / nullif(total_cases, 0) * 100) THEN (CAST(icu AS DOUBLE) / nullif(total_cases, 0) * 100) ELSE CAST(round(CAST(CAST((CAST(icu AS DOUBLE) / nullif(total_cases, 0) * 100) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS pct_icu
FROM rc
