-- Default rate per category of every string column of the training applications.
WITH long AS (UNPIVOT (SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE FROM application_train) ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE INTO NAME column_name VALUE value)
SELECT column_name, value, COUNT(*) AS applicants, COUNT(*) FILTER (WHERE TARGET = 1) AS defaulters,
    CAST(COUNT(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / COUNT(*) AS default_rate
FROM long
GROUP BY column_name, value
