-- Rows per year and raw severity, with their share of the year.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records
),
c AS (SELECT CAST(year(d) AS INTEGER) AS year, Severity AS severity, count(*) AS cases FROM cases WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT year, severity, CAST(cases AS BIGINT) AS cases, cases / sum(cases) OVER (PARTITION BY year) AS share FROM c
