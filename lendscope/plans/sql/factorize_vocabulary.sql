-- Code of every application string value in order of first appearance (training rows, then scoring rows, each by id), after dropping gender 'XNA'.
WITH apps AS (
    SELECT 0 AS part, SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE FROM application_train
    UNION ALL
    SELECT 1 AS part, SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE FROM application_test
),
kept AS (SELECT * FROM apps WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
long AS (
    UNPIVOT kept ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, EMERGENCYSTATE_MODE INTO NAME column_name VALUE value
),
firsts AS (
    SELECT column_name, value, part, SK_ID_CURR AS first_id FROM (
        SELECT column_name, value, part, SK_ID_CURR,
            ROW_NUMBER() OVER (PARTITION BY column_name, value ORDER BY part, SK_ID_CURR) AS rn
        FROM long
    ) r WHERE rn = 1
)
SELECT column_name, value,
    CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY part, first_id) - 1 AS INTEGER) AS code,
    first_id
FROM firsts
