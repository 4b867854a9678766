-- Mean of every numeric, non-id column per applicant; NaN counts as missing.
SELECT
    SK_ID_CURR,
    CAST(AVG(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS DOUBLE) AS NUM_INSTALMENT_VERSION,
    CAST(AVG(NUM_INSTALMENT_NUMBER) AS DOUBLE) AS NUM_INSTALMENT_NUMBER,
    CAST(AVG(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS DOUBLE) AS DAYS_INSTALMENT,
    CAST(AVG(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) AS DOUBLE) AS DAYS_ENTRY_PAYMENT,
    CAST(AVG(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS DOUBLE) AS AMT_INSTALMENT,
    CAST(AVG(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS DOUBLE) AS AMT_PAYMENT
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
