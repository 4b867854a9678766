-- Missing (NULL or NaN) and NaN counts of every column of the eight raw tables.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, COUNT(*) FILTER (WHERE TARGET IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE TARGET IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, COUNT(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, COUNT(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, COUNT(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_CHILDREN IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_INCOME_TOTAL)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, COUNT(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, COUNT(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, COUNT(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(REGION_POPULATION_RELATIVE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, COUNT(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_REGISTRATION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, COUNT(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, COUNT(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(OWN_CAR_AGE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, COUNT(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_MOBIL IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_CONT_MOBILE' AS column_name, COUNT(*) FILTER (WHERE FLAG_CONT_MOBILE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_CONT_MOBILE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, COUNT(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_EMAIL IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, COUNT(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_FAM_MEMBERS)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, COUNT(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT_W_CITY' AS column_name, COUNT(*) FILTER (WHERE REGION_RATING_CLIENT_W_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_RATING_CLIENT_W_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_REGION_NOT_LIVE_REGION' AS column_name, COUNT(*) FILTER (WHERE REG_REGION_NOT_LIVE_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_REGION_NOT_LIVE_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_REGION_NOT_WORK_REGION' AS column_name, COUNT(*) FILTER (WHERE REG_REGION_NOT_WORK_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_REGION_NOT_WORK_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'LIVE_REGION_NOT_WORK_REGION' AS column_name, COUNT(*) FILTER (WHERE LIVE_REGION_NOT_WORK_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE LIVE_REGION_NOT_WORK_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_CITY_NOT_LIVE_CITY' AS column_name, COUNT(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, COUNT(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'LIVE_CITY_NOT_WORK_CITY' AS column_name, COUNT(*) FILTER (WHERE LIVE_CITY_NOT_WORK_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE LIVE_CITY_NOT_WORK_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_1)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_2)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_3)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, COUNT(*) FILTER (WHERE APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) AS missing_total, COUNT(*) FILTER (WHERE isnan(APARTMENTS_AVG)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'YEARS_BUILD_AVG' AS column_name, COUNT(*) FILTER (WHERE YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) AS missing_total, COUNT(*) FILTER (WHERE isnan(YEARS_BUILD_AVG)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TOTALAREA_MODE' AS column_name, COUNT(*) FILTER (WHERE TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(TOTALAREA_MODE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, COUNT(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, COUNT(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, COUNT(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, COUNT(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_LAST_PHONE_CHANGE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, COUNT(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) / COUNT(*) AS missing_percent FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, COUNT(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, COUNT(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, COUNT(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_CHILDREN IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_INCOME_TOTAL)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, COUNT(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, COUNT(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, COUNT(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(REGION_POPULATION_RELATIVE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, COUNT(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_REGISTRATION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, COUNT(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, COUNT(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(OWN_CAR_AGE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, COUNT(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_MOBIL IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_CONT_MOBILE' AS column_name, COUNT(*) FILTER (WHERE FLAG_CONT_MOBILE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_CONT_MOBILE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, COUNT(*) FILTER (WHERE FLAG_PHONE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_PHONE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, COUNT(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_EMAIL IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, COUNT(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_FAM_MEMBERS)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, COUNT(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT_W_CITY' AS column_name, COUNT(*) FILTER (WHERE REGION_RATING_CLIENT_W_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REGION_RATING_CLIENT_W_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_REGION_NOT_LIVE_REGION' AS column_name, COUNT(*) FILTER (WHERE REG_REGION_NOT_LIVE_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_REGION_NOT_LIVE_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_REGION_NOT_WORK_REGION' AS column_name, COUNT(*) FILTER (WHERE REG_REGION_NOT_WORK_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_REGION_NOT_WORK_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'LIVE_REGION_NOT_WORK_REGION' AS column_name, COUNT(*) FILTER (WHERE LIVE_REGION_NOT_WORK_REGION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE LIVE_REGION_NOT_WORK_REGION IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_CITY_NOT_LIVE_CITY' AS column_name, COUNT(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, COUNT(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'LIVE_CITY_NOT_WORK_CITY' AS column_name, COUNT(*) FILTER (WHERE LIVE_CITY_NOT_WORK_CITY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE LIVE_CITY_NOT_WORK_CITY IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_1)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_2)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) AS missing_total, COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_3)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, COUNT(*) FILTER (WHERE APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) AS missing_total, COUNT(*) FILTER (WHERE isnan(APARTMENTS_AVG)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'YEARS_BUILD_AVG' AS column_name, COUNT(*) FILTER (WHERE YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) AS missing_total, COUNT(*) FILTER (WHERE isnan(YEARS_BUILD_AVG)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'TOTALAREA_MODE' AS column_name, COUNT(*) FILTER (WHERE TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(TOTALAREA_MODE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, COUNT(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, COUNT(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, COUNT(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, COUNT(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_LAST_PHONE_CHANGE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, COUNT(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, COUNT(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) / COUNT(*) AS missing_percent FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, COUNT(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, COUNT(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, COUNT(*) FILTER (WHERE DAYS_CREDIT IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_CREDIT IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, COUNT(*) FILTER (WHERE DAYS_CREDIT_ENDDATE IS NULL OR isnan(DAYS_CREDIT_ENDDATE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_CREDIT_ENDDATE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_CREDIT_ENDDATE IS NULL OR isnan(DAYS_CREDIT_ENDDATE)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, COUNT(*) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_ENDDATE_FACT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NULL OR isnan(AMT_CREDIT_MAX_OVERDUE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_MAX_OVERDUE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NULL OR isnan(AMT_CREDIT_MAX_OVERDUE)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, COUNT(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_DEBT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_LIMIT IS NULL OR isnan(AMT_CREDIT_SUM_LIMIT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_LIMIT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_LIMIT IS NULL OR isnan(AMT_CREDIT_SUM_LIMIT)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_OVERDUE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, COUNT(*) FILTER (WHERE CREDIT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CREDIT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, COUNT(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) / COUNT(*) AS missing_percent FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) / COUNT(*) AS missing_percent FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) / COUNT(*) AS missing_percent FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, COUNT(*) FILTER (WHERE STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE STATUS IS NULL) / COUNT(*) AS missing_percent FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, COUNT(*) FILTER (WHERE AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_APPLICATION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, COUNT(*) FILTER (WHERE AMT_DOWN_PAYMENT IS NULL OR isnan(AMT_DOWN_PAYMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_DOWN_PAYMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_DOWN_PAYMENT IS NULL OR isnan(AMT_DOWN_PAYMENT)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, COUNT(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, COUNT(*) FILTER (WHERE NFLAG_LAST_APPL_IN_DAY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NFLAG_LAST_APPL_IN_DAY IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, COUNT(*) FILTER (WHERE RATE_DOWN_PAYMENT IS NULL OR isnan(RATE_DOWN_PAYMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(RATE_DOWN_PAYMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE RATE_DOWN_PAYMENT IS NULL OR isnan(RATE_DOWN_PAYMENT)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIMARY' AS column_name, COUNT(*) FILTER (WHERE RATE_INTEREST_PRIMARY IS NULL OR isnan(RATE_INTEREST_PRIMARY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(RATE_INTEREST_PRIMARY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE RATE_INTEREST_PRIMARY IS NULL OR isnan(RATE_INTEREST_PRIMARY)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIVILEGED' AS column_name, COUNT(*) FILTER (WHERE RATE_INTEREST_PRIVILEGED IS NULL OR isnan(RATE_INTEREST_PRIVILEGED)) AS missing_total, COUNT(*) FILTER (WHERE isnan(RATE_INTEREST_PRIVILEGED)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE RATE_INTEREST_PRIVILEGED IS NULL OR isnan(RATE_INTEREST_PRIVILEGED)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, COUNT(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, COUNT(*) FILTER (WHERE DAYS_DECISION IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_DECISION IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, COUNT(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, COUNT(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, COUNT(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, COUNT(*) FILTER (WHERE CHANNEL_TYPE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CHANNEL_TYPE IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, COUNT(*) FILTER (WHERE SELLERPLACE_AREA IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SELLERPLACE_AREA IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, COUNT(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, COUNT(*) FILTER (WHERE CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_PAYMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, COUNT(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DRAWING' AS column_name, COUNT(*) FILTER (WHERE DAYS_FIRST_DRAWING IS NULL OR isnan(DAYS_FIRST_DRAWING)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_FIRST_DRAWING)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_FIRST_DRAWING IS NULL OR isnan(DAYS_FIRST_DRAWING)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, COUNT(*) FILTER (WHERE DAYS_FIRST_DUE IS NULL OR isnan(DAYS_FIRST_DUE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_FIRST_DUE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_FIRST_DUE IS NULL OR isnan(DAYS_FIRST_DUE)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE_1ST_VERSION' AS column_name, COUNT(*) FILTER (WHERE DAYS_LAST_DUE_1ST_VERSION IS NULL OR isnan(DAYS_LAST_DUE_1ST_VERSION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_LAST_DUE_1ST_VERSION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_LAST_DUE_1ST_VERSION IS NULL OR isnan(DAYS_LAST_DUE_1ST_VERSION)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, COUNT(*) FILTER (WHERE DAYS_LAST_DUE IS NULL OR isnan(DAYS_LAST_DUE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_LAST_DUE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_LAST_DUE IS NULL OR isnan(DAYS_LAST_DUE)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, COUNT(*) FILTER (WHERE DAYS_TERMINATION IS NULL OR isnan(DAYS_TERMINATION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_TERMINATION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_TERMINATION IS NULL OR isnan(DAYS_TERMINATION)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS column_name, COUNT(*) FILTER (WHERE NFLAG_INSURED_ON_APPROVAL IS NULL OR isnan(NFLAG_INSURED_ON_APPROVAL)) AS missing_total, COUNT(*) FILTER (WHERE isnan(NFLAG_INSURED_ON_APPROVAL)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NFLAG_INSURED_ON_APPROVAL IS NULL OR isnan(NFLAG_INSURED_ON_APPROVAL)) / COUNT(*) AS missing_percent FROM previous_application
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, COUNT(*) FILTER (WHERE AMT_BALANCE IS NULL OR isnan(AMT_BALANCE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_BALANCE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_BALANCE IS NULL OR isnan(AMT_BALANCE)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, COUNT(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(AMT_DRAWINGS_ATM_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_ATM_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(AMT_DRAWINGS_ATM_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_OTHER_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(AMT_DRAWINGS_OTHER_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_OTHER_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(AMT_DRAWINGS_OTHER_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_DRAWINGS_POS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_POS_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_POS_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_DRAWINGS_POS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_POS_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, COUNT(*) FILTER (WHERE AMT_INST_MIN_REGULARITY IS NULL OR isnan(AMT_INST_MIN_REGULARITY)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_INST_MIN_REGULARITY)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_INST_MIN_REGULARITY IS NULL OR isnan(AMT_INST_MIN_REGULARITY)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, COUNT(*) FILTER (WHERE AMT_PAYMENT_TOTAL_CURRENT IS NULL OR isnan(AMT_PAYMENT_TOTAL_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT_TOTAL_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_PAYMENT_TOTAL_CURRENT IS NULL OR isnan(AMT_PAYMENT_TOTAL_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, COUNT(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL IS NULL OR isnan(AMT_RECEIVABLE_PRINCIPAL)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_RECEIVABLE_PRINCIPAL)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL IS NULL OR isnan(AMT_RECEIVABLE_PRINCIPAL)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, COUNT(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE IS NULL OR isnan(AMT_TOTAL_RECEIVABLE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_TOTAL_RECEIVABLE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE IS NULL OR isnan(AMT_TOTAL_RECEIVABLE)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS column_name, COUNT(*) FILTER (WHERE CNT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(CNT_DRAWINGS_ATM_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_DRAWINGS_ATM_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(CNT_DRAWINGS_ATM_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, COUNT(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_OTHER_CURRENT' AS column_name, COUNT(*) FILTER (WHERE CNT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(CNT_DRAWINGS_OTHER_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_DRAWINGS_OTHER_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(CNT_DRAWINGS_OTHER_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_POS_CURRENT' AS column_name, COUNT(*) FILTER (WHERE CNT_DRAWINGS_POS_CURRENT IS NULL OR isnan(CNT_DRAWINGS_POS_CURRENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_DRAWINGS_POS_CURRENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_DRAWINGS_POS_CURRENT IS NULL OR isnan(CNT_DRAWINGS_POS_CURRENT)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_INSTALMENT_MATURE_CUM' AS column_name, COUNT(*) FILTER (WHERE CNT_INSTALMENT_MATURE_CUM IS NULL OR isnan(CNT_INSTALMENT_MATURE_CUM)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_INSTALMENT_MATURE_CUM)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_INSTALMENT_MATURE_CUM IS NULL OR isnan(CNT_INSTALMENT_MATURE_CUM)) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, COUNT(*) FILTER (WHERE SK_DPD IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_DPD IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, COUNT(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_DPD_DEF IS NULL) / COUNT(*) AS missing_percent FROM credit_card_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, COUNT(*) FILTER (WHERE CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_INSTALMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT)) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, COUNT(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE)) AS missing_total, COUNT(*) FILTER (WHERE isnan(CNT_INSTALMENT_FUTURE)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE)) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, COUNT(*) FILTER (WHERE SK_DPD IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_DPD IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, COUNT(*) FILTER (WHERE SK_DPD_DEF IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_DPD_DEF IS NULL) / COUNT(*) AS missing_percent FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, COUNT(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION)) AS missing_total, COUNT(*) FILTER (WHERE isnan(NUM_INSTALMENT_VERSION)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION)) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, COUNT(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) AS missing_total, CAST(0 AS BIGINT) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, COUNT(*) FILTER (WHERE DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_INSTALMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT)) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(DAYS_ENTRY_PAYMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT)) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, COUNT(*) FILTER (WHERE AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_INSTALMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT)) / COUNT(*) AS missing_percent FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, COUNT(*) FILTER (WHERE AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT)) AS missing_total, COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT)) AS nan_total, 100e0 * COUNT(*) FILTER (WHERE AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT)) / COUNT(*) AS missing_percent FROM installments_payments
