-- Per applicant: repayment rows aggregated to IP_ features.
SELECT
    SK_ID_CURR,
    CAST(COUNT(DISTINCT SK_ID_PREV) AS BIGINT) AS IP_SK_ID_PREV_NUNIQUE,
    MIN(NUM_INSTALMENT_VERSION) AS IP_NUM_INSTALMENT_VERSION_MIN,
    MAX(NUM_INSTALMENT_VERSION) AS IP_NUM_INSTALMENT_VERSION_MAX,
    AVG(NUM_INSTALMENT_VERSION) AS IP_NUM_INSTALMENT_VERSION_MEAN,
    MIN(NUM_INSTALMENT_NUMBER) AS IP_NUM_INSTALMENT_NUMBER_MIN,
    MAX(NUM_INSTALMENT_NUMBER) AS IP_NUM_INSTALMENT_NUMBER_MAX,
    AVG(NUM_INSTALMENT_NUMBER) AS IP_NUM_INSTALMENT_NUMBER_MEAN,
    MIN(AMT_INSTALMENT) AS IP_AMT_INSTALMENT_MIN,
    MAX(AMT_INSTALMENT) AS IP_AMT_INSTALMENT_MAX,
    AVG(AMT_INSTALMENT) AS IP_AMT_INSTALMENT_MEAN,
    MIN(AMT_PAYMENT) AS IP_AMT_PAYMENT_MIN,
    MAX(AMT_PAYMENT) AS IP_AMT_PAYMENT_MAX,
    AVG(AMT_PAYMENT) AS IP_AMT_PAYMENT_MEAN,
    MIN(DAYS_INSTALMENT) AS IP_DAYS_INSTALMENT_MIN,
    MAX(DAYS_INSTALMENT) AS IP_DAYS_INSTALMENT_MAX,
    AVG(DAYS_INSTALMENT) AS IP_DAYS_INSTALMENT_MEAN,
    VAR_SAMP(DAYS_INSTALMENT) AS IP_DAYS_INSTALMENT_VAR,
    MIN(DAYS_ENTRY_PAYMENT) AS IP_DAYS_ENTRY_PAYMENT_MIN,
    MAX(DAYS_ENTRY_PAYMENT) AS IP_DAYS_ENTRY_PAYMENT_MAX,
    AVG(DAYS_ENTRY_PAYMENT) AS IP_DAYS_ENTRY_PAYMENT_MEAN,
    VAR_SAMP(DAYS_ENTRY_PAYMENT) AS IP_DAYS_ENTRY_PAYMENT_VAR
FROM (
    SELECT SK_ID_CURR, SK_ID_PREV,
        CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION,
        NUM_INSTALMENT_NUMBER,
        CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT,
        CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
        CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
        CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
    FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL
) p
GROUP BY SK_ID_CURR
