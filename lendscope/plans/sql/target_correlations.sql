-- Correlation of every non-string training column with the label, ranked from most positive; NULL correlations get no rank.
WITH c AS (
SELECT 'SK_ID_CURR' AS column_name, CAST(REGR_COUNT(TARGET, SK_ID_CURR) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, SK_ID_CURR) < 2 OR REGR_SXX(TARGET, SK_ID_CURR) = 0 OR REGR_SYY(TARGET, SK_ID_CURR) = 0 THEN NULL ELSE REGR_SXY(TARGET, SK_ID_CURR) / SQRT(REGR_SXX(TARGET, SK_ID_CURR) * REGR_SYY(TARGET, SK_ID_CURR)) END AS r FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, CAST(REGR_COUNT(TARGET, CNT_CHILDREN) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, CNT_CHILDREN) < 2 OR REGR_SXX(TARGET, CNT_CHILDREN) = 0 OR REGR_SYY(TARGET, CNT_CHILDREN) = 0 THEN NULL ELSE REGR_SXY(TARGET, CNT_CHILDREN) / SQRT(REGR_SXX(TARGET, CNT_CHILDREN) * REGR_SYY(TARGET, CNT_CHILDREN)) END AS r FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, CAST(REGR_COUNT(TARGET, AMT_INCOME_TOTAL) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, AMT_INCOME_TOTAL) < 2 OR REGR_SXX(TARGET, AMT_INCOME_TOTAL) = 0 OR REGR_SYY(TARGET, AMT_INCOME_TOTAL) = 0 THEN NULL ELSE REGR_SXY(TARGET, AMT_INCOME_TOTAL) / SQRT(REGR_SXX(TARGET, AMT_INCOME_TOTAL) * REGR_SYY(TARGET, AMT_INCOME_TOTAL)) END AS r FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, CAST(REGR_COUNT(TARGET, AMT_CREDIT) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, AMT_CREDIT) < 2 OR REGR_SXX(TARGET, AMT_CREDIT) = 0 OR REGR_SYY(TARGET, AMT_CREDIT) = 0 THEN NULL ELSE REGR_SXY(TARGET, AMT_CREDIT) / SQRT(REGR_SXX(TARGET, AMT_CREDIT) * REGR_SYY(TARGET, AMT_CREDIT)) END AS r FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, CAST(REGR_COUNT(TARGET, AMT_ANNUITY) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, AMT_ANNUITY) < 2 OR REGR_SXX(TARGET, AMT_ANNUITY) = 0 OR REGR_SYY(TARGET, AMT_ANNUITY) = 0 THEN NULL ELSE REGR_SXY(TARGET, AMT_ANNUITY) / SQRT(REGR_SXX(TARGET, AMT_ANNUITY) * REGR_SYY(TARGET, AMT_ANNUITY)) END AS r FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, CAST(REGR_COUNT(TARGET, AMT_GOODS_PRICE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, AMT_GOODS_PRICE) < 2 OR REGR_SXX(TARGET, AMT_GOODS_PRICE) = 0 OR REGR_SYY(TARGET, AMT_GOODS_PRICE) = 0 THEN NULL ELSE REGR_SXY(TARGET, AMT_GOODS_PRICE) / SQRT(REGR_SXX(TARGET, AMT_GOODS_PRICE) * REGR_SYY(TARGET, AMT_GOODS_PRICE)) END AS r FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, CAST(REGR_COUNT(TARGET, REGION_POPULATION_RELATIVE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REGION_POPULATION_RELATIVE) < 2 OR REGR_SXX(TARGET, REGION_POPULATION_RELATIVE) = 0 OR REGR_SYY(TARGET, REGION_POPULATION_RELATIVE) = 0 THEN NULL ELSE REGR_SXY(TARGET, REGION_POPULATION_RELATIVE) / SQRT(REGR_SXX(TARGET, REGION_POPULATION_RELATIVE) * REGR_SYY(TARGET, REGION_POPULATION_RELATIVE)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, CAST(REGR_COUNT(TARGET, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, DAYS_BIRTH) * REGR_SYY(TARGET, DAYS_BIRTH)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, CAST(REGR_COUNT(TARGET, DAYS_EMPLOYED) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_EMPLOYED) < 2 OR REGR_SXX(TARGET, DAYS_EMPLOYED) = 0 OR REGR_SYY(TARGET, DAYS_EMPLOYED) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_EMPLOYED) / SQRT(REGR_SXX(TARGET, DAYS_EMPLOYED) * REGR_SYY(TARGET, DAYS_EMPLOYED)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, CAST(REGR_COUNT(TARGET, DAYS_REGISTRATION) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_REGISTRATION) < 2 OR REGR_SXX(TARGET, DAYS_REGISTRATION) = 0 OR REGR_SYY(TARGET, DAYS_REGISTRATION) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_REGISTRATION) / SQRT(REGR_SXX(TARGET, DAYS_REGISTRATION) * REGR_SYY(TARGET, DAYS_REGISTRATION)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, CAST(REGR_COUNT(TARGET, DAYS_ID_PUBLISH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_ID_PUBLISH) < 2 OR REGR_SXX(TARGET, DAYS_ID_PUBLISH) = 0 OR REGR_SYY(TARGET, DAYS_ID_PUBLISH) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_ID_PUBLISH) / SQRT(REGR_SXX(TARGET, DAYS_ID_PUBLISH) * REGR_SYY(TARGET, DAYS_ID_PUBLISH)) END AS r FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, CAST(REGR_COUNT(TARGET, OWN_CAR_AGE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, OWN_CAR_AGE) < 2 OR REGR_SXX(TARGET, OWN_CAR_AGE) = 0 OR REGR_SYY(TARGET, OWN_CAR_AGE) = 0 THEN NULL ELSE REGR_SXY(TARGET, OWN_CAR_AGE) / SQRT(REGR_SXX(TARGET, OWN_CAR_AGE) * REGR_SYY(TARGET, OWN_CAR_AGE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_MOBIL) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_MOBIL) < 2 OR REGR_SXX(TARGET, FLAG_MOBIL) = 0 OR REGR_SYY(TARGET, FLAG_MOBIL) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_MOBIL) / SQRT(REGR_SXX(TARGET, FLAG_MOBIL) * REGR_SYY(TARGET, FLAG_MOBIL)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_EMP_PHONE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_EMP_PHONE) < 2 OR REGR_SXX(TARGET, FLAG_EMP_PHONE) = 0 OR REGR_SYY(TARGET, FLAG_EMP_PHONE) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_EMP_PHONE) / SQRT(REGR_SXX(TARGET, FLAG_EMP_PHONE) * REGR_SYY(TARGET, FLAG_EMP_PHONE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_WORK_PHONE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_WORK_PHONE) < 2 OR REGR_SXX(TARGET, FLAG_WORK_PHONE) = 0 OR REGR_SYY(TARGET, FLAG_WORK_PHONE) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_WORK_PHONE) / SQRT(REGR_SXX(TARGET, FLAG_WORK_PHONE) * REGR_SYY(TARGET, FLAG_WORK_PHONE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_CONT_MOBILE' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_CONT_MOBILE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_CONT_MOBILE) < 2 OR REGR_SXX(TARGET, FLAG_CONT_MOBILE) = 0 OR REGR_SYY(TARGET, FLAG_CONT_MOBILE) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_CONT_MOBILE) / SQRT(REGR_SXX(TARGET, FLAG_CONT_MOBILE) * REGR_SYY(TARGET, FLAG_CONT_MOBILE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_PHONE' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_PHONE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_PHONE) < 2 OR REGR_SXX(TARGET, FLAG_PHONE) = 0 OR REGR_SYY(TARGET, FLAG_PHONE) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_PHONE) / SQRT(REGR_SXX(TARGET, FLAG_PHONE) * REGR_SYY(TARGET, FLAG_PHONE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_EMAIL) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_EMAIL) < 2 OR REGR_SXX(TARGET, FLAG_EMAIL) = 0 OR REGR_SYY(TARGET, FLAG_EMAIL) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_EMAIL) / SQRT(REGR_SXX(TARGET, FLAG_EMAIL) * REGR_SYY(TARGET, FLAG_EMAIL)) END AS r FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, CAST(REGR_COUNT(TARGET, CNT_FAM_MEMBERS) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, CNT_FAM_MEMBERS) < 2 OR REGR_SXX(TARGET, CNT_FAM_MEMBERS) = 0 OR REGR_SYY(TARGET, CNT_FAM_MEMBERS) = 0 THEN NULL ELSE REGR_SXY(TARGET, CNT_FAM_MEMBERS) / SQRT(REGR_SXX(TARGET, CNT_FAM_MEMBERS) * REGR_SYY(TARGET, CNT_FAM_MEMBERS)) END AS r FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, CAST(REGR_COUNT(TARGET, REGION_RATING_CLIENT) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REGION_RATING_CLIENT) < 2 OR REGR_SXX(TARGET, REGION_RATING_CLIENT) = 0 OR REGR_SYY(TARGET, REGION_RATING_CLIENT) = 0 THEN NULL ELSE REGR_SXY(TARGET, REGION_RATING_CLIENT) / SQRT(REGR_SXX(TARGET, REGION_RATING_CLIENT) * REGR_SYY(TARGET, REGION_RATING_CLIENT)) END AS r FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT_W_CITY' AS column_name, CAST(REGR_COUNT(TARGET, REGION_RATING_CLIENT_W_CITY) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REGION_RATING_CLIENT_W_CITY) < 2 OR REGR_SXX(TARGET, REGION_RATING_CLIENT_W_CITY) = 0 OR REGR_SYY(TARGET, REGION_RATING_CLIENT_W_CITY) = 0 THEN NULL ELSE REGR_SXY(TARGET, REGION_RATING_CLIENT_W_CITY) / SQRT(REGR_SXX(TARGET, REGION_RATING_CLIENT_W_CITY) * REGR_SYY(TARGET, REGION_RATING_CLIENT_W_CITY)) END AS r FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, CAST(REGR_COUNT(TARGET, HOUR_APPR_PROCESS_START) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, HOUR_APPR_PROCESS_START) < 2 OR REGR_SXX(TARGET, HOUR_APPR_PROCESS_START) = 0 OR REGR_SYY(TARGET, HOUR_APPR_PROCESS_START) = 0 THEN NULL ELSE REGR_SXY(TARGET, HOUR_APPR_PROCESS_START) / SQRT(REGR_SXX(TARGET, HOUR_APPR_PROCESS_START) * REGR_SYY(TARGET, HOUR_APPR_PROCESS_START)) END AS r FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION' AS column_name, CAST(REGR_COUNT(TARGET, REG_REGION_NOT_LIVE_REGION) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REG_REGION_NOT_LIVE_REGION) < 2 OR REGR_SXX(TARGET, REG_REGION_NOT_LIVE_REGION) = 0 OR REGR_SYY(TARGET, REG_REGION_NOT_LIVE_REGION) = 0 THEN NULL ELSE REGR_SXY(TARGET, REG_REGION_NOT_LIVE_REGION) / SQRT(REGR_SXX(TARGET, REG_REGION_NOT_LIVE_REGION) * REGR_SYY(TARGET, REG_REGION_NOT_LIVE_REGION)) END AS r FROM application_train
UNION ALL
SELECT 'REG_REGION_NOT_WORK_REGION' AS column_name, CAST(REGR_COUNT(TARGET, REG_REGION_NOT_WORK_REGION) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REG_REGION_NOT_WORK_REGION) < 2 OR REGR_SXX(TARGET, REG_REGION_NOT_WORK_REGION) = 0 OR REGR_SYY(TARGET, REG_REGION_NOT_WORK_REGION) = 0 THEN NULL ELSE REGR_SXY(TARGET, REG_REGION_NOT_WORK_REGION) / SQRT(REGR_SXX(TARGET, REG_REGION_NOT_WORK_REGION) * REGR_SYY(TARGET, REG_REGION_NOT_WORK_REGION)) END AS r FROM application_train
UNION ALL
SELECT 'LIVE_REGION_NOT_WORK_REGION' AS column_name, CAST(REGR_COUNT(TARGET, LIVE_REGION_NOT_WORK_REGION) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, LIVE_REGION_NOT_WORK_REGION) < 2 OR REGR_SXX(TARGET, LIVE_REGION_NOT_WORK_REGION) = 0 OR REGR_SYY(TARGET, LIVE_REGION_NOT_WORK_REGION) = 0 THEN NULL ELSE REGR_SXY(TARGET, LIVE_REGION_NOT_WORK_REGION) / SQRT(REGR_SXX(TARGET, LIVE_REGION_NOT_WORK_REGION) * REGR_SYY(TARGET, LIVE_REGION_NOT_WORK_REGION)) END AS r FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_LIVE_CITY' AS column_name, CAST(REGR_COUNT(TARGET, REG_CITY_NOT_LIVE_CITY) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REG_CITY_NOT_LIVE_CITY) < 2 OR REGR_SXX(TARGET, REG_CITY_NOT_LIVE_CITY) = 0 OR REGR_SYY(TARGET, REG_CITY_NOT_LIVE_CITY) = 0 THEN NULL ELSE REGR_SXY(TARGET, REG_CITY_NOT_LIVE_CITY) / SQRT(REGR_SXX(TARGET, REG_CITY_NOT_LIVE_CITY) * REGR_SYY(TARGET, REG_CITY_NOT_LIVE_CITY)) END AS r FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY' AS column_name, CAST(REGR_COUNT(TARGET, REG_CITY_NOT_WORK_CITY) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, REG_CITY_NOT_WORK_CITY) < 2 OR REGR_SXX(TARGET, REG_CITY_NOT_WORK_CITY) = 0 OR REGR_SYY(TARGET, REG_CITY_NOT_WORK_CITY) = 0 THEN NULL ELSE REGR_SXY(TARGET, REG_CITY_NOT_WORK_CITY) / SQRT(REGR_SXX(TARGET, REG_CITY_NOT_WORK_CITY) * REGR_SYY(TARGET, REG_CITY_NOT_WORK_CITY)) END AS r FROM application_train
UNION ALL
SELECT 'LIVE_CITY_NOT_WORK_CITY' AS column_name, CAST(REGR_COUNT(TARGET, LIVE_CITY_NOT_WORK_CITY) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, LIVE_CITY_NOT_WORK_CITY) < 2 OR REGR_SXX(TARGET, LIVE_CITY_NOT_WORK_CITY) = 0 OR REGR_SYY(TARGET, LIVE_CITY_NOT_WORK_CITY) = 0 THEN NULL ELSE REGR_SXY(TARGET, LIVE_CITY_NOT_WORK_CITY) / SQRT(REGR_SXX(TARGET, LIVE_CITY_NOT_WORK_CITY) * REGR_SYY(TARGET, LIVE_CITY_NOT_WORK_CITY)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, CAST(REGR_COUNT(TARGET, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1) * REGR_SYY(TARGET, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, CAST(REGR_COUNT(TARGET, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2) * REGR_SYY(TARGET, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, CAST(REGR_COUNT(TARGET, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, CAST(REGR_COUNT(TARGET, APARTMENTS_AVG) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, APARTMENTS_AVG) < 2 OR REGR_SXX(TARGET, APARTMENTS_AVG) = 0 OR REGR_SYY(TARGET, APARTMENTS_AVG) = 0 THEN NULL ELSE REGR_SXY(TARGET, APARTMENTS_AVG) / SQRT(REGR_SXX(TARGET, APARTMENTS_AVG) * REGR_SYY(TARGET, APARTMENTS_AVG)) END AS r FROM application_train
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS column_name, CAST(REGR_COUNT(TARGET, YEARS_BUILD_AVG) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, YEARS_BUILD_AVG) < 2 OR REGR_SXX(TARGET, YEARS_BUILD_AVG) = 0 OR REGR_SYY(TARGET, YEARS_BUILD_AVG) = 0 THEN NULL ELSE REGR_SXY(TARGET, YEARS_BUILD_AVG) / SQRT(REGR_SXX(TARGET, YEARS_BUILD_AVG) * REGR_SYY(TARGET, YEARS_BUILD_AVG)) END AS r FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE' AS column_name, CAST(REGR_COUNT(TARGET, TOTALAREA_MODE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, TOTALAREA_MODE) < 2 OR REGR_SXX(TARGET, TOTALAREA_MODE) = 0 OR REGR_SYY(TARGET, TOTALAREA_MODE) = 0 THEN NULL ELSE REGR_SXY(TARGET, TOTALAREA_MODE) / SQRT(REGR_SXX(TARGET, TOTALAREA_MODE) * REGR_SYY(TARGET, TOTALAREA_MODE)) END AS r FROM application_train
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, CAST(REGR_COUNT(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) < 2 OR REGR_SXX(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) = 0 OR REGR_SYY(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) = 0 THEN NULL ELSE REGR_SXY(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) / SQRT(REGR_SXX(TARGET, OBS_30_CNT_SOCIAL_CIRCLE) * REGR_SYY(TARGET, OBS_30_CNT_SOCIAL_CIRCLE)) END AS r FROM application_train
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, CAST(REGR_COUNT(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) < 2 OR REGR_SXX(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) = 0 OR REGR_SYY(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) = 0 THEN NULL ELSE REGR_SXY(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) / SQRT(REGR_SXX(TARGET, DEF_30_CNT_SOCIAL_CIRCLE) * REGR_SYY(TARGET, DEF_30_CNT_SOCIAL_CIRCLE)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, CAST(REGR_COUNT(TARGET, DAYS_LAST_PHONE_CHANGE) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_LAST_PHONE_CHANGE) < 2 OR REGR_SXX(TARGET, DAYS_LAST_PHONE_CHANGE) = 0 OR REGR_SYY(TARGET, DAYS_LAST_PHONE_CHANGE) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_LAST_PHONE_CHANGE) / SQRT(REGR_SXX(TARGET, DAYS_LAST_PHONE_CHANGE) * REGR_SYY(TARGET, DAYS_LAST_PHONE_CHANGE)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_2) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_2) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_2) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_2) * REGR_SYY(TARGET, FLAG_DOCUMENT_2)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_3) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_3) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_3) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_3) * REGR_SYY(TARGET, FLAG_DOCUMENT_3)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_4) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_4) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_4) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_4) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_4) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_4) * REGR_SYY(TARGET, FLAG_DOCUMENT_4)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_5) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_5) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_5) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_5) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_5) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_5) * REGR_SYY(TARGET, FLAG_DOCUMENT_5)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_6) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_6) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_6) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_6) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_6) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_6) * REGR_SYY(TARGET, FLAG_DOCUMENT_6)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_7) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_7) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_7) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_7) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_7) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_7) * REGR_SYY(TARGET, FLAG_DOCUMENT_7)) END AS r FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, CAST(REGR_COUNT(TARGET, FLAG_DOCUMENT_8) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, FLAG_DOCUMENT_8) < 2 OR REGR_SXX(TARGET, FLAG_DOCUMENT_8) = 0 OR REGR_SYY(TARGET, FLAG_DOCUMENT_8) = 0 THEN NULL ELSE REGR_SXY(TARGET, FLAG_DOCUMENT_8) / SQRT(REGR_SXX(TARGET, FLAG_DOCUMENT_8) * REGR_SYY(TARGET, FLAG_DOCUMENT_8)) END AS r FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, CAST(REGR_COUNT(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) < 2 OR REGR_SXX(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) = 0 OR REGR_SYY(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) = 0 THEN NULL ELSE REGR_SXY(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) / SQRT(REGR_SXX(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR) * REGR_SYY(TARGET, AMT_REQ_CREDIT_BUREAU_YEAR)) END AS r FROM application_train
)
SELECT column_name, n, r, CASE WHEN r IS NULL THEN NULL ELSE CAST(ROW_NUMBER() OVER (ORDER BY r IS NULL, r DESC, column_name) AS INTEGER) END AS rank
FROM c
