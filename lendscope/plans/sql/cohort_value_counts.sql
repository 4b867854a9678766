-- Per category: counts and shares among all training applicants and among defaulters.
WITH t AS (
    SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE, CAST(CNT_CHILDREN AS VARCHAR) AS CNT_CHILDREN, CAST(FLAG_MOBIL AS VARCHAR) AS FLAG_MOBIL, CAST(FLAG_EMP_PHONE AS VARCHAR) AS FLAG_EMP_PHONE, CAST(FLAG_WORK_PHONE AS VARCHAR) AS FLAG_WORK_PHONE, CAST(FLAG_CONT_MOBILE AS VARCHAR) AS FLAG_CONT_MOBILE, CAST(FLAG_PHONE AS VARCHAR) AS FLAG_PHONE, CAST(FLAG_EMAIL AS VARCHAR) AS FLAG_EMAIL FROM application_train
),
long AS (UNPIVOT t ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE, CNT_CHILDREN, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL INTO NAME column_name VALUE value),
g AS (
    SELECT column_name, value, COUNT(*) AS all_count, COUNT(*) FILTER (WHERE TARGET = 1) AS defaulted_count
    FROM long GROUP BY column_name, value
)
SELECT column_name, value, all_count, defaulted_count,
    100e0 * all_count / SUM(all_count) OVER (PARTITION BY column_name) AS all_percent,
    CASE WHEN SUM(defaulted_count) OVER (PARTITION BY column_name) > 0
        THEN 100e0 * defaulted_count / SUM(defaulted_count) OVER (PARTITION BY column_name) END AS defaulted_percent
FROM g
