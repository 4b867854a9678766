-- Summary statistics of every non-string training column (quartiles interpolate).
WITH long AS (UNPIVOT (SELECT CAST(SK_ID_CURR AS DOUBLE) AS SK_ID_CURR, CAST(TARGET AS DOUBLE) AS TARGET, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE) AS AMT_CREDIT, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE) AS AMT_ANNUITY, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE) AS AMT_GOODS_PRICE, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE) AS OWN_CAR_AGE, CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE, CAST(FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE, CAST(FLAG_CONT_MOBILE AS DOUBLE) AS FLAG_CONT_MOBILE, CAST(FLAG_PHONE AS DOUBLE) AS FLAG_PHONE, CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT, CAST(REGION_RATING_CLIENT_W_CITY AS DOUBLE) AS REGION_RATING_CLIENT_W_CITY, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START, CAST(REG_REGION_NOT_LIVE_REGION AS DOUBLE) AS REG_REGION_NOT_LIVE_REGION, CAST(REG_REGION_NOT_WORK_REGION AS DOUBLE) AS REG_REGION_NOT_WORK_REGION, CAST(LIVE_REGION_NOT_WORK_REGION AS DOUBLE) AS LIVE_REGION_NOT_WORK_REGION, CAST(REG_CITY_NOT_LIVE_CITY AS DOUBLE) AS REG_CITY_NOT_LIVE_CITY, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(LIVE_CITY_NOT_WORK_CITY AS DOUBLE) AS LIVE_CITY_NOT_WORK_CITY, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE) AS EXT_SOURCE_1, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE) AS EXT_SOURCE_2, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE) AS EXT_SOURCE_3, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE) AS APARTMENTS_AVG, CAST(CASE WHEN isnan(YEARS_BUILD_AVG) THEN NULL ELSE YEARS_BUILD_AVG END AS DOUBLE) AS YEARS_BUILD_AVG, CAST(CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS DOUBLE) AS TOTALAREA_MODE, CAST(CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END AS DOUBLE) AS OBS_30_CNT_SOCIAL_CIRCLE, CAST(CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END AS DOUBLE) AS DEF_30_CNT_SOCIAL_CIRCLE, CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS FLAG_DOCUMENT_2, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS FLAG_DOCUMENT_4, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS FLAG_DOCUMENT_5, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS FLAG_DOCUMENT_7, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train) ON SK_ID_CURR, TARGET, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION, REG_REGION_NOT_WORK_REGION, LIVE_REGION_NOT_WORK_REGION, REG_CITY_NOT_LIVE_CITY, REG_CITY_NOT_WORK_CITY, LIVE_CITY_NOT_WORK_CITY, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, YEARS_BUILD_AVG, TOTALAREA_MODE, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, AMT_REQ_CREDIT_BUREAU_YEAR INTO NAME column_name VALUE value)
SELECT column_name, COUNT(*) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM long
WHERE value IS NOT NULL
GROUP BY column_name
