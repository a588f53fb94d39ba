-- Row counts of the two raw inputs.
SELECT 'case_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM case_records
UNION ALL
SELECT 'weather_daily', CAST(count(*) AS BIGINT) FROM weather_daily
