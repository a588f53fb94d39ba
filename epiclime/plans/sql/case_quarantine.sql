-- Rejected case rows with the first failed check.
WITH q AS (
    SELECT Patient_ID, Date_of_Infection, source_path, landed_at,
           CASE WHEN nullif(trim(Date_of_Infection), '') IS NULL THEN 'missing_date'
                WHEN try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) IS NULL THEN 'bad_date'
                WHEN nullif(trim(Patient_ID), '') IS NULL THEN 'missing_id' END AS reason
    FROM case_records
)
SELECT * FROM q WHERE reason IS NOT NULL
