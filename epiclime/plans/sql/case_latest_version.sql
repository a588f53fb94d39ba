-- Latest landed version per patient and infection date.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
v AS (
    SELECT nullif(trim(Patient_ID), '') AS patient_id, d AS infection_date,
           max(struct_pack(landed_at, source_path, has_region := Region IS NOT NULL, Region, has_severity := Severity IS NOT NULL, Severity, has_hospitalized := Hospitalized IS NOT NULL, Hospitalized, has_icu_admission := ICU_Admission IS NOT NULL, ICU_Admission)) AS m
    FROM cases WHERE d IS NOT NULL AND nullif(trim(Patient_ID), '') IS NOT NULL GROUP BY 1, 2
)
SELECT patient_id, infection_date, m.Region AS Region, m.Severity AS Severity, m.Hospitalized AS Hospitalized,
       m.ICU_Admission AS ICU_Admission, m.source_path AS source_path, m.landed_at AS landed_at
FROM v
