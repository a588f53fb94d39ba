-- Groups of case rows identical in every column, with their size.
SELECT Patient_ID, Date_of_Infection, source_path, landed_at, CAST(count(*) AS BIGINT) AS copies
FROM case_records GROUP BY Patient_ID, Age, Gender, Region, Preexisting_Condition, Date_of_Infection, COVID_Strain, Symptoms, Severity, Hospitalized, Hospital_Admission_Date, Hospital_Discharge_Date, ICU_Admission, Ventilator_Support, Recovered, Date_of_Recovery, Reinfection, Date_of_Reinfection, Vaccination_Status, Vaccine_Type, Doses_Received, Date_of_Last_Dose, Long_COVID_Symptoms, Occupation, Smoking_Status, BMI, source_path, landed_at HAVING count(*) > 1
