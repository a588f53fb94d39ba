-- Distinct patients in hospital per day and region, by listing every day of every stay.
WITH stays AS (
    SELECT lower(trim(Region)) AS region, trim(Patient_ID) AS patient,
           try_cast(regexp_extract(Hospital_Admission_Date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS a,
           try_cast(regexp_extract(Hospital_Discharge_Date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS b
    FROM case_records WHERE trim(Patient_ID) <> ''
),
days AS (SELECT region, patient, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM stays WHERE a <= b)
SELECT CAST(d AS DATE) AS date, region, count(DISTINCT patient) AS patients FROM days GROUP BY 1, 2
