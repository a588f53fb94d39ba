-- Share still ill after each number of days: every smaller day's product, worked out by a self-join.
WITH rows AS (
    SELECT Vaccination_Status AS s, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS d,
           try_cast(regexp_extract(Date_of_Recovery, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS r, CAST(landed_at AS DATE) AS seen
    FROM case_records
),
times AS (SELECT s, r IS NOT NULL AS well, CAST(coalesce(r, seen) - d AS INTEGER) AS days FROM rows WHERE d IS NOT NULL),
steps AS (
    SELECT a.s, a.days, (SELECT count(*) FROM times b WHERE b.s IS NOT DISTINCT FROM a.s AND b.days >= a.days) AS at_risk,
           count(*) AS recovered
    FROM times a WHERE well AND days >= 0 GROUP BY 1, 2
)
SELECT a.s AS Vaccination_Status, a.days, a.at_risk, a.recovered, product(1 - b.recovered / b.at_risk) AS share_ill
FROM steps a JOIN steps b ON a.s IS NOT DISTINCT FROM b.s AND b.days <= a.days
GROUP BY 1, 2, 3, 4
