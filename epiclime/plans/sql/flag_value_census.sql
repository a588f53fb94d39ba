-- Raw flag values, frequency and whether the annual counts count them.
SELECT 'Severity' AS column_name, Severity AS raw_value, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(Severity = 'High', false) AS counted
FROM case_records GROUP BY 2
UNION ALL
SELECT 'Hospitalized', Hospitalized, CAST(count(*) AS BIGINT), coalesce(Hospitalized = 'Yes', false)
FROM case_records GROUP BY 2
UNION ALL
SELECT 'ICU_Admission', ICU_Admission, CAST(count(*) AS BIGINT), coalesce(ICU_Admission = 'Yes', false)
FROM case_records GROUP BY 2
