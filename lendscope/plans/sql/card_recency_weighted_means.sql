-- Recency-weighted mean (weight -1 / MONTHS_BALANCE) per applicant; NULL when any row lacks the value or has month 0.
SELECT
    SK_ID_CURR,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (MONTHS_BALANCE)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (MONTHS_BALANCE)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS MONTHS_BALANCE,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_BALANCE,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (AMT_CREDIT_LIMIT_ACTUAL)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (AMT_CREDIT_LIMIT_ACTUAL)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_CREDIT_LIMIT_ACTUAL,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_DRAWINGS_ATM_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_DRAWINGS_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_OTHER_CURRENT) THEN NULL ELSE AMT_DRAWINGS_OTHER_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_OTHER_CURRENT) THEN NULL ELSE AMT_DRAWINGS_OTHER_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_DRAWINGS_OTHER_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_DRAWINGS_POS_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_INST_MIN_REGULARITY,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_PAYMENT_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_PAYMENT_TOTAL_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_RECEIVABLE_PRINCIPAL) THEN NULL ELSE AMT_RECEIVABLE_PRINCIPAL END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_RECEIVABLE_PRINCIPAL) THEN NULL ELSE AMT_RECEIVABLE_PRINCIPAL END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_RECEIVABLE_PRINCIPAL,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS AMT_TOTAL_RECEIVABLE,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE CNT_DRAWINGS_ATM_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE CNT_DRAWINGS_ATM_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_DRAWINGS_ATM_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CNT_DRAWINGS_CURRENT)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CNT_DRAWINGS_CURRENT)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_DRAWINGS_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_OTHER_CURRENT) THEN NULL ELSE CNT_DRAWINGS_OTHER_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_OTHER_CURRENT) THEN NULL ELSE CNT_DRAWINGS_OTHER_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_DRAWINGS_OTHER_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_POS_CURRENT) THEN NULL ELSE CNT_DRAWINGS_POS_CURRENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_DRAWINGS_POS_CURRENT) THEN NULL ELSE CNT_DRAWINGS_POS_CURRENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_DRAWINGS_POS_CURRENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT_MATURE_CUM) THEN NULL ELSE CNT_INSTALMENT_MATURE_CUM END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT_MATURE_CUM) THEN NULL ELSE CNT_INSTALMENT_MATURE_CUM END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_INSTALMENT_MATURE_CUM,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS SK_DPD,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD_DEF)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD_DEF)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS SK_DPD_DEF
FROM credit_card_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
