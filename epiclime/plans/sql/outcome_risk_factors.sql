-- Outcome counts per value of seven attributes; the relative risk compares with all other rows.
WITH rows AS (
    SELECT *, CASE WHEN regexp_full_match(Age, '[0-9]{1,2}')
                   THEN concat(CAST(Age AS INTEGER) // 10 * 10, '-', CAST(Age AS INTEGER) // 10 * 10 + 9) END AS decade
    FROM case_records
    WHERE try_cast(regexp_extract(Date_of_Infection, '(?s)^ *(\d{4}-\d{1,2}-\d{1,2})(?:\D.*)?$', 1) AS DATE) IS NOT NULL
),
long AS (
    SELECT Patient_ID, Hospitalized, ICU_Admission, unnest([
        {'factor': 'Age', 'vals': [decade]}, {'factor': 'Gender', 'vals': [Gender]},
        {'factor': 'Preexisting_Condition', 'vals': CASE WHEN Preexisting_Condition IS NULL THEN [NULL]
            ELSE list_distinct(list_transform(string_split(Preexisting_Condition, ';'), lambda x: trim(x))) END},
        {'factor': 'COVID_Strain', 'vals': [COVID_Strain]}, {'factor': 'Vaccine_Type', 'vals': [Vaccine_Type]},
        {'factor': 'Smoking_Status', 'vals': [Smoking_Status]}, {'factor': 'Occupation', 'vals': [Occupation]}]) AS f
    FROM rows
),
each AS (SELECT Patient_ID, Hospitalized, ICU_Admission, f.factor AS factor, unnest(f.vals) AS value FROM long),
grouped AS (
    SELECT factor, value, count(Patient_ID) AS total_cases, count(*) FILTER (WHERE Hospitalized = 'Yes') AS hospitalized,
           count(*) FILTER (WHERE ICU_Admission = 'Yes') AS icu
    FROM each GROUP BY 1, 2
),
everyone AS (SELECT count(Patient_ID) AS n, count(*) FILTER (WHERE Hospitalized = 'Yes') AS h FROM rows)
SELECT factor, value, total_cases, hospitalized, icu,
       (hospitalized / nullif(total_cases, 0)) / nullif((h - hospitalized) / nullif(n - total_cases, 0), 0) AS relative_risk
FROM grouped, everyone
