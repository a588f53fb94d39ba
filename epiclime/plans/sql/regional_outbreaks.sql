-- Runs of weeks whose cases exceed the eight weeks before by more than two deviations.
WITH rows AS (
    SELECT lower(trim(Region)) AS region, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d
    FROM case_records WHERE Patient_ID IS NOT NULL AND Region IS NOT NULL
),
counted AS (SELECT region, CAST(date_trunc('week', d) AS DATE) AS w, count(*) AS n FROM rows WHERE d IS NOT NULL GROUP BY 1, 2),
weeks AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS w FROM counted),
filled AS (
    SELECT r.region, weeks.w, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT region FROM counted) r CROSS JOIN weeks LEFT JOIN counted c ON c.region = r.region AND c.w = weeks.w
),
judged AS (
    SELECT *, n >= 5 AND count(*) OVER b = 8 AND n - avg(n) OVER b > 2 * stddev_samp(n) OVER b + 1e-9 AS high
    FROM filled WINDOW b AS (PARTITION BY region ORDER BY w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
runs AS (SELECT *, sum(CAST(NOT high AS INTEGER)) OVER (PARTITION BY region ORDER BY w) AS run FROM judged)
SELECT region, min(w) AS first_week, max(w) AS last_week, CAST(sum(n) AS BIGINT) AS cases,
       (list(w ORDER BY n DESC, w))[1] AS peak_week, max(n) AS peak_cases
FROM runs WHERE high GROUP BY region, run
