-- Every distinct raw infection-date text with its parse and frequency.
SELECT Date_of_Infection AS raw_text, try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) AS parsed_date,
       CAST(year(try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE)) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS row_count
FROM case_records GROUP BY 1
