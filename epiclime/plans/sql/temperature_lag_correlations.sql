-- Correlation of each day's mean temperature with the case counts 0 to 28 days later.
WITH cases AS (
    SELECT *, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d FROM case_records
),
counted AS (
    SELECT d, count(Patient_ID) AS cases, count(*) FILTER (WHERE Hospitalized = 'Yes') AS hospitalized
    FROM cases WHERE d IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM counted
),
days AS (
    SELECT c.d, coalesce(n.cases, 0) AS cases, coalesce(n.hospitalized, 0) AS hospitalized
    FROM calendar c LEFT JOIN counted n ON c.d = n.d
),
temps AS (
    SELECT try_cast(regexp_extract(date, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d, avg(try_cast(tavg AS DOUBLE)) AS temp
    FROM weather_daily
    WHERE try_cast(tavg AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(tavg AS DOUBLE)) GROUP BY 1
),
pairs AS (
    SELECT lag, t.temp, x.cases, x.hospitalized
    FROM range(29) r(lag) JOIN temps t ON true JOIN days x ON x.d = t.d + CAST(lag AS INTEGER)
)
SELECT CAST(r.lag AS INTEGER) AS lag_days, count(temp) AS days,
       CASE WHEN count(temp) > 1 AND stddev_pop(temp) > 0 AND stddev_pop(cases) > 0 THEN corr(cases, temp) END
           AS cases_correlation,
       CASE WHEN count(temp) > 1 AND stddev_pop(temp) > 0 AND stddev_pop(hospitalized) > 0 THEN corr(hospitalized, temp) END
           AS hospitalized_correlation
FROM range(29) r(lag) LEFT JOIN pairs p ON p.lag = r.lag GROUP BY 1
