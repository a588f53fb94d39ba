-- Per uploaded file: rows, missing IDs, bad dates, unknown severities and date range.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
)
SELECT source_path, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE nullif(trim(Patient_ID), '') IS NULL) AS BIGINT) AS missing_ids,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE Severity IS NULL OR Severity NOT IN ('Low', 'Moderate', 'High', 'Severe')) AS BIGINT) AS unknown_severity,
       min(d) AS min_date, max(d) AS max_date
FROM cases GROUP BY 1
