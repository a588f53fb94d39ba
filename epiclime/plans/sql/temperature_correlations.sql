-- Pearson r of yearly temperature with three counts, to 4 places.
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
SELECT CASE WHEN (CASE WHEN regr_count(CAST(total_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(total_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(total_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) * regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) END) IS NULL OR isnan(CASE WHEN regr_count(CAST(total_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(total_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(total_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) * regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) END) OR isinf(CASE WHEN regr_count(CAST(total_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(total_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(total_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) * regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) END) THEN (CASE WHEN regr_count(CAST(total_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(total_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(total_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) * regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) END) ELSE CAST(round(CAST(CAST((CASE WHEN regr_count(CAST(total_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(total_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(total_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(total_cases AS DOUBLE), avg_temp) * regr_syy(CAST(total_cases AS DOUBLE), avg_temp)) END) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS temp_cases_correlation,
       CASE WHEN (CASE WHEN regr_count(CAST(hospitalized_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(hospitalized_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) * regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) END) IS NULL OR isnan(CASE WHEN regr_count(CAST(hospitalized_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(hospitalized_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) * regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) END) OR isinf(CASE WHEN regr_count(CAST(hospitalized_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(hospitalized_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) * regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) END) THEN (CASE WHEN regr_count(CAST(hospitalized_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(hospitalized_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) * regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) END) ELSE CAST(round(CAST(CAST((CASE WHEN regr_count(CAST(hospitalized_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(hospitalized_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(hospitalized_cases AS DOUBLE), avg_temp) * regr_syy(CAST(hospitalized_cases AS DOUBLE), avg_temp)) END) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS temp_hospitalization_correlation,
       CASE WHEN (CASE WHEN regr_count(CAST(severe_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(severe_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(severe_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) * regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) END) IS NULL OR isnan(CASE WHEN regr_count(CAST(severe_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(severe_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(severe_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) * regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) END) OR isinf(CASE WHEN regr_count(CAST(severe_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(severe_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(severe_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) * regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) END) THEN (CASE WHEN regr_count(CAST(severe_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(severe_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(severe_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) * regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) END) ELSE CAST(round(CAST(CAST((CASE WHEN regr_count(CAST(severe_cases AS DOUBLE), avg_temp) < 2 THEN NULL WHEN isnan(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp)) OR isnan(regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) THEN CAST('NaN' AS DOUBLE) WHEN regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) = 0 OR regr_syy(CAST(severe_cases AS DOUBLE), avg_temp) = 0 THEN NULL ELSE regr_sxy(CAST(severe_cases AS DOUBLE), avg_temp) / sqrt(regr_sxx(CAST(severe_cases AS DOUBLE), avg_temp) * regr_syy(CAST(severe_cases AS DOUBLE), avg_temp)) END) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS temp_severity_correlation
FROM annual
