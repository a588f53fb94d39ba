-- One row per uploaded file with its base name, row count and landing time.
SELECT source_path, regexp_extract(source_path, '[^/]*$', 0) AS file_name,
       CAST(count(*) AS BIGINT) AS row_count, max(landed_at) AS landed_at
FROM case_records GROUP BY 1
