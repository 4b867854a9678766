-- Number of earlier applications and their summed credit per applicant.
SELECT
    SK_ID_CURR,
    COUNT(*) AS PREV_APP_COUNT,
    COALESCE(SUM(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END), 0e0) AS TOTAL_PREV_LOAN_AMT
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
