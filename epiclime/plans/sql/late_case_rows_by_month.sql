-- Per infection month: dated case rows landing at most 30 days after the end of their UTC day,
-- rows landing later, and the largest lag in whole days.
WITH c AS (
    SELECT try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d,
           landed_at
    FROM case_records
),
l AS (
    SELECT d, epoch_us(landed_at) - (CAST(d - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 AS lag
    FROM c WHERE d IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE lag <= 30 * 86400000000) AS BIGINT) AS on_time_rows,
       CAST(count(*) FILTER (WHERE lag > 30 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max(lag) / 86400000000) AS BIGINT) AS max_lag_days
FROM l GROUP BY 1, 2
