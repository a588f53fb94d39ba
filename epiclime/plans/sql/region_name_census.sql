-- Spellings of each region name grouped by trimmed lower-case key.
SELECT lower(trim(Region)) AS region_key,
       coalesce(list_sort(list_distinct(list(Region))), []) AS spellings,
       CAST(count(*) AS BIGINT) AS row_count
FROM case_records GROUP BY 1
