-- Length of stay per infection year and severity, from the sorted list of each group's lengths.
WITH rows AS (
    SELECT Severity AS severity,
           try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d,
           try_cast(regexp_extract(Hospital_Admission_Date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS a,
           try_cast(regexp_extract(Hospital_Discharge_Date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS b
    FROM case_records
),
lengths AS (
    SELECT CAST(year(d) AS INTEGER) AS year, severity, b < a OR b < d AS wrong,
           CASE WHEN NOT (b < a OR b < d) THEN CAST(b - a AS INTEGER) END AS days
    FROM rows WHERE d IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
),
grouped AS (
    SELECT year, severity, count(days) AS stays, count(*) FILTER (WHERE wrong) AS disagreeing,
           avg(days) AS mean_days, max(days) AS max_days, list_sort(list(days) FILTER (WHERE days IS NOT NULL)) AS l
    FROM lengths GROUP BY 1, 2
)
SELECT year, severity, stays, disagreeing, mean_days, l[(stays + 1) // 2] AS median_days,
       l[(9 * stays + 9) // 10] AS p90_days, max_days
FROM grouped
