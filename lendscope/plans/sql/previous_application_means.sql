-- Mean of every numeric, non-id column per applicant; NaN counts as missing.
SELECT
    SK_ID_CURR,
    CAST(AVG(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS DOUBLE) AS AMT_ANNUITY,
    CAST(AVG(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS DOUBLE) AS AMT_APPLICATION,
    CAST(AVG(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS DOUBLE) AS AMT_CREDIT,
    CAST(AVG(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) AS DOUBLE) AS AMT_DOWN_PAYMENT,
    CAST(AVG(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS DOUBLE) AS AMT_GOODS_PRICE,
    CAST(AVG(HOUR_APPR_PROCESS_START) AS DOUBLE) AS HOUR_APPR_PROCESS_START,
    CAST(AVG(NFLAG_LAST_APPL_IN_DAY) AS DOUBLE) AS NFLAG_LAST_APPL_IN_DAY,
    CAST(AVG(CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) AS DOUBLE) AS RATE_DOWN_PAYMENT,
    CAST(AVG(CASE WHEN isnan(RATE_INTEREST_PRIMARY) THEN NULL ELSE RATE_INTEREST_PRIMARY END) AS DOUBLE) AS RATE_INTEREST_PRIMARY,
    CAST(AVG(CASE WHEN isnan(RATE_INTEREST_PRIVILEGED) THEN NULL ELSE RATE_INTEREST_PRIVILEGED END) AS DOUBLE) AS RATE_INTEREST_PRIVILEGED,
    CAST(AVG(DAYS_DECISION) AS DOUBLE) AS DAYS_DECISION,
    CAST(AVG(SELLERPLACE_AREA) AS DOUBLE) AS SELLERPLACE_AREA,
    CAST(AVG(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS DOUBLE) AS CNT_PAYMENT,
    CAST(AVG(CASE WHEN isnan(DAYS_FIRST_DRAWING) THEN NULL ELSE DAYS_FIRST_DRAWING END) AS DOUBLE) AS DAYS_FIRST_DRAWING,
    CAST(AVG(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) AS DOUBLE) AS DAYS_FIRST_DUE,
    CAST(AVG(CASE WHEN isnan(DAYS_LAST_DUE_1ST_VERSION) THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END) AS DOUBLE) AS DAYS_LAST_DUE_1ST_VERSION,
    CAST(AVG(CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END) AS DOUBLE) AS DAYS_LAST_DUE,
    CAST(AVG(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) AS DOUBLE) AS DAYS_TERMINATION,
    CAST(AVG(CASE WHEN isnan(NFLAG_INSURED_ON_APPROVAL) THEN NULL ELSE NFLAG_INSURED_ON_APPROVAL END) AS DOUBLE) AS NFLAG_INSURED_ON_APPROVAL
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
