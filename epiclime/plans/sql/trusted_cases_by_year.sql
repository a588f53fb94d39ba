-- Typed case rows with a valid infection date.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
)
SELECT Patient_ID, Region, d AS infection_date, CAST(year(d) AS INTEGER) AS year, Severity,
       coalesce(Hospitalized = 'Yes', false) AS hospitalized, coalesce(ICU_Admission = 'Yes', false) AS icu,
       source_path, landed_at
FROM cases WHERE d IS NOT NULL
