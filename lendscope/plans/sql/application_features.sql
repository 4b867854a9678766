-- Cleaned, enriched and integer-encoded applications: gender 'XNA' dropped, the employment placeholder removed,
-- 16 derived columns, and string columns replaced by first-appearance codes (NULL is -1).
WITH codes AS (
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

),
a AS (
    SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
    FROM (
        SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION, REG_REGION_NOT_WORK_REGION, LIVE_REGION_NOT_WORK_REGION, REG_CITY_NOT_LIVE_CITY, REG_CITY_NOT_WORK_CITY, LIVE_CITY_NOT_WORK_CITY, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, YEARS_BUILD_AVG, TOTALAREA_MODE, EMERGENCYSTATE_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train
        UNION ALL
        SELECT SK_ID_CURR, NULL, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION, REG_REGION_NOT_WORK_REGION, LIVE_REGION_NOT_WORK_REGION, REG_CITY_NOT_LIVE_CITY, REG_CITY_NOT_WORK_CITY, LIVE_CITY_NOT_WORK_CITY, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, YEARS_BUILD_AVG, TOTALAREA_MODE, EMERGENCYSTATE_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test
    ) u
    WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
)
SELECT
    a.SK_ID_CURR,
    a.TARGET,
    CAST(COALESCE(k_NAME_CONTRACT_TYPE.code, -1) AS INTEGER) AS NAME_CONTRACT_TYPE,
    CAST(COALESCE(k_CODE_GENDER.code, -1) AS INTEGER) AS CODE_GENDER,
    CAST(COALESCE(k_FLAG_OWN_CAR.code, -1) AS INTEGER) AS FLAG_OWN_CAR,
    CAST(COALESCE(k_FLAG_OWN_REALTY.code, -1) AS INTEGER) AS FLAG_OWN_REALTY,
    a.CNT_CHILDREN,
    a.AMT_INCOME_TOTAL,
    a.AMT_CREDIT,
    a.AMT_ANNUITY,
    a.AMT_GOODS_PRICE,
    CAST(COALESCE(k_NAME_TYPE_SUITE.code, -1) AS INTEGER) AS NAME_TYPE_SUITE,
    CAST(COALESCE(k_NAME_INCOME_TYPE.code, -1) AS INTEGER) AS NAME_INCOME_TYPE,
    CAST(COALESCE(k_NAME_EDUCATION_TYPE.code, -1) AS INTEGER) AS NAME_EDUCATION_TYPE,
    CAST(COALESCE(k_NAME_FAMILY_STATUS.code, -1) AS INTEGER) AS NAME_FAMILY_STATUS,
    CAST(COALESCE(k_NAME_HOUSING_TYPE.code, -1) AS INTEGER) AS NAME_HOUSING_TYPE,
    a.REGION_POPULATION_RELATIVE,
    a.DAYS_BIRTH,
    a.DAYS_EMPLOYED,
    a.DAYS_REGISTRATION,
    a.DAYS_ID_PUBLISH,
    a.OWN_CAR_AGE,
    a.FLAG_MOBIL,
    a.FLAG_EMP_PHONE,
    a.FLAG_WORK_PHONE,
    a.FLAG_CONT_MOBILE,
    a.FLAG_PHONE,
    a.FLAG_EMAIL,
    CAST(COALESCE(k_OCCUPATION_TYPE.code, -1) AS INTEGER) AS OCCUPATION_TYPE,
    a.CNT_FAM_MEMBERS,
    a.REGION_RATING_CLIENT,
    a.REGION_RATING_CLIENT_W_CITY,
    CAST(COALESCE(k_WEEKDAY_APPR_PROCESS_START.code, -1) AS INTEGER) AS WEEKDAY_APPR_PROCESS_START,
    a.HOUR_APPR_PROCESS_START,
    a.REG_REGION_NOT_LIVE_REGION,
    a.REG_REGION_NOT_WORK_REGION,
    a.LIVE_REGION_NOT_WORK_REGION,
    a.REG_CITY_NOT_LIVE_CITY,
    a.REG_CITY_NOT_WORK_CITY,
    a.LIVE_CITY_NOT_WORK_CITY,
    CAST(COALESCE(k_ORGANIZATION_TYPE.code, -1) AS INTEGER) AS ORGANIZATION_TYPE,
    a.EXT_SOURCE_1,
    a.EXT_SOURCE_2,
    a.EXT_SOURCE_3,
    a.APARTMENTS_AVG,
    a.YEARS_BUILD_AVG,
    a.TOTALAREA_MODE,
    CAST(COALESCE(k_EMERGENCYSTATE_MODE.code, -1) AS INTEGER) AS EMERGENCYSTATE_MODE,
    a.OBS_30_CNT_SOCIAL_CIRCLE,
    a.DEF_30_CNT_SOCIAL_CIRCLE,
    a.DAYS_LAST_PHONE_CHANGE,
    a.FLAG_DOCUMENT_2,
    a.FLAG_DOCUMENT_3,
    a.FLAG_DOCUMENT_4,
    a.FLAG_DOCUMENT_5,
    a.FLAG_DOCUMENT_6,
    a.FLAG_DOCUMENT_7,
    a.FLAG_DOCUMENT_8,
    a.AMT_REQ_CREDIT_BUREAU_YEAR,
    CAST(COALESCE(a.FLAG_DOCUMENT_2, 0) + COALESCE(a.FLAG_DOCUMENT_3, 0) + COALESCE(a.FLAG_DOCUMENT_4, 0) + COALESCE(a.FLAG_DOCUMENT_5, 0) + COALESCE(a.FLAG_DOCUMENT_6, 0) + COALESCE(a.FLAG_DOCUMENT_7, 0) + COALESCE(a.FLAG_DOCUMENT_8, 0) AS INTEGER) AS DOCUMENT_COUNT,
    a.EXT_SOURCE_1 * a.EXT_SOURCE_2 * a.EXT_SOURCE_3 AS EXT_SOURCES_PROD,
    LEAST(a.EXT_SOURCE_1, a.EXT_SOURCE_2, a.EXT_SOURCE_3) AS EXT_SOURCES_MIN,
    GREATEST(a.EXT_SOURCE_1, a.EXT_SOURCE_2, a.EXT_SOURCE_3) AS EXT_SOURCES_MAX,
    CASE WHEN (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (COALESCE(a.EXT_SOURCE_1, 0e0) + COALESCE(a.EXT_SOURCE_2, 0e0) + COALESCE(a.EXT_SOURCE_3, 0e0)) / (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) END AS EXT_SOURCES_MEAN,
    CASE WHEN (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (COALESCE(POWER(a.EXT_SOURCE_1 - (CASE WHEN (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (COALESCE(a.EXT_SOURCE_1, 0e0) + COALESCE(a.EXT_SOURCE_2, 0e0) + COALESCE(a.EXT_SOURCE_3, 0e0)) / (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) END), 2), 0e0) + COALESCE(POWER(a.EXT_SOURCE_2 - (CASE WHEN (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (COALESCE(a.EXT_SOURCE_1, 0e0) + COALESCE(a.EXT_SOURCE_2, 0e0) + COALESCE(a.EXT_SOURCE_3, 0e0)) / (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) END), 2), 0e0) + COALESCE(POWER(a.EXT_SOURCE_3 - (CASE WHEN (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (COALESCE(a.EXT_SOURCE_1, 0e0) + COALESCE(a.EXT_SOURCE_2, 0e0) + COALESCE(a.EXT_SOURCE_3, 0e0)) / (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) END), 2), 0e0)) / (CASE WHEN a.EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END + CASE WHEN a.EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) END AS EXT_SOURCES_VAR,
    CAST(a.AMT_CREDIT AS DOUBLE) / NULLIF(a.AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY,
    CAST(a.AMT_CREDIT AS DOUBLE) / NULLIF(a.AMT_GOODS_PRICE, 0) AS CREDIT_TO_GOODS,
    CAST(a.AMT_ANNUITY AS DOUBLE) / NULLIF(a.AMT_INCOME_TOTAL, 0) AS ANNUITY_TO_INCOME,
    CAST(a.AMT_CREDIT AS DOUBLE) / NULLIF(a.AMT_INCOME_TOTAL, 0) AS CREDIT_TO_INCOME,
    CAST(a.AMT_INCOME_TOTAL AS DOUBLE) / NULLIF(a.DAYS_EMPLOYED, 0) AS EMPLOYED_TO_INCOME,
    CAST(a.AMT_INCOME_TOTAL AS DOUBLE) / NULLIF(a.DAYS_BIRTH, 0) AS BIRTH_TO_INCOME,
    CAST(a.DAYS_EMPLOYED AS DOUBLE) / NULLIF(a.DAYS_BIRTH, 0) AS EMPLOYED_TO_BIRTH,
    CAST(a.OWN_CAR_AGE AS DOUBLE) / NULLIF(a.DAYS_BIRTH, 0) AS CAR_TO_BIRTH,
    CAST(a.OWN_CAR_AGE AS DOUBLE) / NULLIF(a.DAYS_EMPLOYED, 0) AS CAR_TO_EMPLOYED,
    CAST(a.DAYS_LAST_PHONE_CHANGE AS DOUBLE) / NULLIF(a.DAYS_BIRTH, 0) AS PHONE_TO_BIRTH
FROM a
LEFT JOIN codes k_NAME_CONTRACT_TYPE ON k_NAME_CONTRACT_TYPE.column_name = 'NAME_CONTRACT_TYPE' AND k_NAME_CONTRACT_TYPE.value = a.NAME_CONTRACT_TYPE
LEFT JOIN codes k_CODE_GENDER ON k_CODE_GENDER.column_name = 'CODE_GENDER' AND k_CODE_GENDER.value = a.CODE_GENDER
LEFT JOIN codes k_FLAG_OWN_CAR ON k_FLAG_OWN_CAR.column_name = 'FLAG_OWN_CAR' AND k_FLAG_OWN_CAR.value = a.FLAG_OWN_CAR
LEFT JOIN codes k_FLAG_OWN_REALTY ON k_FLAG_OWN_REALTY.column_name = 'FLAG_OWN_REALTY' AND k_FLAG_OWN_REALTY.value = a.FLAG_OWN_REALTY
LEFT JOIN codes k_NAME_TYPE_SUITE ON k_NAME_TYPE_SUITE.column_name = 'NAME_TYPE_SUITE' AND k_NAME_TYPE_SUITE.value = a.NAME_TYPE_SUITE
LEFT JOIN codes k_NAME_INCOME_TYPE ON k_NAME_INCOME_TYPE.column_name = 'NAME_INCOME_TYPE' AND k_NAME_INCOME_TYPE.value = a.NAME_INCOME_TYPE
LEFT JOIN codes k_NAME_EDUCATION_TYPE ON k_NAME_EDUCATION_TYPE.column_name = 'NAME_EDUCATION_TYPE' AND k_NAME_EDUCATION_TYPE.value = a.NAME_EDUCATION_TYPE
LEFT JOIN codes k_NAME_FAMILY_STATUS ON k_NAME_FAMILY_STATUS.column_name = 'NAME_FAMILY_STATUS' AND k_NAME_FAMILY_STATUS.value = a.NAME_FAMILY_STATUS
LEFT JOIN codes k_NAME_HOUSING_TYPE ON k_NAME_HOUSING_TYPE.column_name = 'NAME_HOUSING_TYPE' AND k_NAME_HOUSING_TYPE.value = a.NAME_HOUSING_TYPE
LEFT JOIN codes k_OCCUPATION_TYPE ON k_OCCUPATION_TYPE.column_name = 'OCCUPATION_TYPE' AND k_OCCUPATION_TYPE.value = a.OCCUPATION_TYPE
LEFT JOIN codes k_WEEKDAY_APPR_PROCESS_START ON k_WEEKDAY_APPR_PROCESS_START.column_name = 'WEEKDAY_APPR_PROCESS_START' AND k_WEEKDAY_APPR_PROCESS_START.value = a.WEEKDAY_APPR_PROCESS_START
LEFT JOIN codes k_ORGANIZATION_TYPE ON k_ORGANIZATION_TYPE.column_name = 'ORGANIZATION_TYPE' AND k_ORGANIZATION_TYPE.value = a.ORGANIZATION_TYPE
LEFT JOIN codes k_EMERGENCYSTATE_MODE ON k_EMERGENCYSTATE_MODE.column_name = 'EMERGENCYSTATE_MODE' AND k_EMERGENCYSTATE_MODE.value = a.EMERGENCYSTATE_MODE
