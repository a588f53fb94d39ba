-- Patients with more than one distinct infection date.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
)
SELECT nullif(trim(Patient_ID), '') AS patient_id, CAST(count(DISTINCT d) AS BIGINT) AS infections,
       min(d) AS first_infection, max(d) AS last_infection
FROM cases WHERE d IS NOT NULL AND nullif(trim(Patient_ID), '') IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT d) > 1
