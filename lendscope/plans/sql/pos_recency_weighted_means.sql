-- Recency-weighted mean (weight -1 / MONTHS_BALANCE) per applicant; NULL when any row lacks the value or has month 0.
SELECT
    SK_ID_CURR,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_INSTALMENT,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS CNT_INSTALMENT_FUTURE,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS SK_DPD,
    CASE WHEN COUNT((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD_DEF)) = COUNT(*) THEN SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0)) * (SK_DPD_DEF)) / SUM((-1e0 / NULLIF(MONTHS_BALANCE, 0))) END AS SK_DPD_DEF
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
