-- Distinct non-missing values per string column of the training applications.
WITH long AS (
    SELECT column_name, value FROM application_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE))
)
SELECT column_name, COUNT(DISTINCT value) AS distinct_values
FROM long
GROUP BY column_name
