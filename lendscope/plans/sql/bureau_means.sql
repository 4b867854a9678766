-- Mean of every numeric, non-id column per applicant; NaN counts as missing.
SELECT
    SK_ID_CURR,
    CAST(AVG(DAYS_CREDIT) AS DOUBLE) AS DAYS_CREDIT,
    CAST(AVG(CREDIT_DAY_OVERDUE) AS DOUBLE) AS CREDIT_DAY_OVERDUE,
    CAST(AVG(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) AS DOUBLE) AS DAYS_CREDIT_ENDDATE,
    CAST(AVG(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) AS DOUBLE) AS DAYS_ENDDATE_FACT,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE,
    CAST(AVG(CNT_CREDIT_PROLONG) AS DOUBLE) AS CNT_CREDIT_PROLONG,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS DOUBLE) AS AMT_CREDIT_SUM,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE,
    CAST(AVG(DAYS_CREDIT_UPDATE) AS DOUBLE) AS DAYS_CREDIT_UPDATE,
    CAST(AVG(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS AMT_ANNUITY
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
