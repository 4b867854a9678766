-- Four affordability and employment ratios for every application; zero or missing operands give NULL.
WITH apps AS (
    SELECT SK_ID_CURR, TRUE AS is_train, TARGET, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, FALSE, NULL, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH FROM application_test
)
SELECT
    SK_ID_CURR,
    is_train,
    CAST(TARGET AS INTEGER) AS TARGET,
    CAST(AMT_CREDIT AS DOUBLE) / NULLIF(AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_PERCENT,
    CAST(AMT_ANNUITY AS DOUBLE) / NULLIF(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERCENT,
    CAST(AMT_ANNUITY AS DOUBLE) / NULLIF(AMT_CREDIT, 0) AS CREDIT_TERM,
    CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DOUBLE) / NULLIF(ABS(DAYS_BIRTH), 0) AS DAYS_EMPLOYED_PERCENT
FROM apps
