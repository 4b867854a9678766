-- Declared type and non-missing count of every training column, and how many columns share the type.
SELECT 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS non_missing, CAST(1 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'TARGET' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE TARGET IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE CODE_GENDER IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_CONT_MOBILE' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_CONT_MOBILE IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_PHONE' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_PHONE IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_EMAIL IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REGION_RATING_CLIENT_W_CITY IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REG_REGION_NOT_LIVE_REGION IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_WORK_REGION' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REG_REGION_NOT_WORK_REGION IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'LIVE_REGION_NOT_WORK_REGION' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE LIVE_REGION_NOT_WORK_REGION IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REG_CITY_NOT_LIVE_CITY IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'LIVE_CITY_NOT_WORK_CITY' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE LIVE_CITY_NOT_WORK_CITY IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE YEARS_BUILD_AVG IS NULL OR isnan(YEARS_BUILD_AVG)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS column_name, 'string' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE EMERGENCYSTATE_MODE IS NULL) AS non_missing, CAST(13 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(OBS_30_CNT_SOCIAL_CIRCLE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NULL OR isnan(DEF_30_CNT_SOCIAL_CIRCLE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, 'int' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) AS non_missing, CAST(27 AS INTEGER) AS type_column_count FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'double' AS data_type, COUNT(*) - COUNT(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS non_missing, CAST(18 AS INTEGER) AS type_column_count FROM application_train
