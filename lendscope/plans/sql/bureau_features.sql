-- Per applicant: bureau credits with their monthly-status rollup attached,
-- aggregated to BUREAU_ features.  NaN amounts count as missing.
WITH bb AS (
    SELECT
        SK_ID_BUREAU,
        AVG(CASE WHEN STATUS = '0' THEN 1e0 ELSE 0e0 END) AS STATUS_0,
        AVG(CASE WHEN STATUS = '1' THEN 1e0 ELSE 0e0 END) AS STATUS_1,
        AVG(CASE WHEN STATUS = '2' THEN 1e0 ELSE 0e0 END) AS STATUS_2,
        AVG(CASE WHEN STATUS = '3' THEN 1e0 ELSE 0e0 END) AS STATUS_3,
        AVG(CASE WHEN STATUS = '4' THEN 1e0 ELSE 0e0 END) AS STATUS_4,
        AVG(CASE WHEN STATUS = '5' THEN 1e0 ELSE 0e0 END) AS STATUS_5,
        AVG(CASE WHEN STATUS = 'C' THEN 1e0 ELSE 0e0 END) AS STATUS_C,
        AVG(CASE WHEN STATUS = 'X' THEN 1e0 ELSE 0e0 END) AS STATUS_X,
        MIN(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN,
        MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
        AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
        COUNT(*) AS MONTHS_BALANCE_SIZE
    FROM bureau_balance
    WHERE SK_ID_BUREAU IS NOT NULL
    GROUP BY SK_ID_BUREAU
),
b AS (
    SELECT
        bureau.SK_ID_CURR, bureau.SK_ID_BUREAU, DAYS_CREDIT, CREDIT_DAY_OVERDUE,
        CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
        CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT,
        CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE,
        CNT_CREDIT_PROLONG,
        CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
        CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
        CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END AS AMT_CREDIT_SUM_LIMIT,
        CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE,
        DAYS_CREDIT_UPDATE,
        CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
        bb.MONTHS_BALANCE_MIN, bb.MONTHS_BALANCE_MAX, bb.MONTHS_BALANCE_MEAN, bb.MONTHS_BALANCE_SIZE,
        bb.STATUS_0, bb.STATUS_1, bb.STATUS_2, bb.STATUS_3, bb.STATUS_4, bb.STATUS_5,
        bb.STATUS_1 + bb.STATUS_2 + bb.STATUS_3 + bb.STATUS_4 + bb.STATUS_5 AS STATUS_12345,
        bb.STATUS_C, bb.STATUS_X,
        CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END AS A_ACTIVE,
        CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END AS A_CLOSED,
        CASE WHEN CREDIT_ACTIVE = 'Sold' THEN 1 ELSE 0 END AS A_SOLD,
        CASE WHEN CREDIT_TYPE = 'Consumer credit' THEN 1 ELSE 0 END AS T_CONSUMER,
        CASE WHEN CREDIT_TYPE = 'Credit card' THEN 1 ELSE 0 END AS T_CARD,
        CASE WHEN CREDIT_TYPE = 'Car loan' THEN 1 ELSE 0 END AS T_CAR,
        CASE WHEN CREDIT_TYPE = 'Mortgage' THEN 1 ELSE 0 END AS T_MORTGAGE,
        CASE WHEN CREDIT_TYPE = 'Microloan' THEN 1 ELSE 0 END AS T_MICRO
    FROM bureau LEFT JOIN bb ON bureau.SK_ID_BUREAU = bb.SK_ID_BUREAU
    WHERE bureau.SK_ID_CURR IS NOT NULL
)
SELECT
    SK_ID_CURR,
    CAST(COUNT(DISTINCT SK_ID_BUREAU) AS BIGINT) AS BUREAU_SK_ID_BUREAU_NUNIQUE,
    MIN(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN,
    MAX(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
    AVG(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
    MIN(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MIN,
    MAX(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
    AVG(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MEAN,
    CAST(COALESCE(SUM(CREDIT_DAY_OVERDUE), 0) AS BIGINT) AS BUREAU_CREDIT_DAY_OVERDUE_SUM,
    MIN(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MIN,
    MAX(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MAX,
    MIN(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_MIN,
    MAX(DAYS_ENDDATE_FACT) AS BUREAU_DAYS_ENDDATE_FACT_MAX,
    COALESCE(SUM(DAYS_ENDDATE_FACT), 0) AS BUREAU_DAYS_ENDDATE_FACT_SUM,
    MAX(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MAX,
    AVG(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MEAN,
    MIN(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MIN,
    MAX(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MAX,
    AVG(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MEAN,
    CAST(COALESCE(SUM(CNT_CREDIT_PROLONG), 0) AS BIGINT) AS BUREAU_CNT_CREDIT_PROLONG_SUM,
    MAX(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MAX,
    AVG(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
    MAX(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX,
    AVG(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
    COALESCE(SUM(AMT_CREDIT_SUM_LIMIT), 0) AS BUREAU_AMT_CREDIT_SUM_LIMIT_SUM,
    MAX(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MAX,
    AVG(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MEAN,
    COALESCE(SUM(AMT_CREDIT_SUM_OVERDUE), 0) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM,
    MIN(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MIN,
    MAX(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MAX,
    AVG(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MEAN,
    CAST(COALESCE(SUM(DAYS_CREDIT_UPDATE), 0) AS BIGINT) AS BUREAU_DAYS_CREDIT_UPDATE_SUM,
    AVG(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MEAN,
    AVG(MONTHS_BALANCE_MIN) AS BUREAU_MONTHS_BALANCE_MIN_MEAN,
    CAST(COALESCE(SUM(MONTHS_BALANCE_MIN), 0) AS BIGINT) AS BUREAU_MONTHS_BALANCE_MIN_SUM,
    AVG(MONTHS_BALANCE_MAX) AS BUREAU_MONTHS_BALANCE_MAX_MEAN,
    CAST(COALESCE(SUM(MONTHS_BALANCE_MAX), 0) AS BIGINT) AS BUREAU_MONTHS_BALANCE_MAX_SUM,
    AVG(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_MEAN,
    VAR_SAMP(MONTHS_BALANCE_MEAN) AS BUREAU_MONTHS_BALANCE_MEAN_VAR,
    AVG(MONTHS_BALANCE_SIZE) AS BUREAU_MONTHS_BALANCE_SIZE_MEAN,
    CAST(COALESCE(SUM(MONTHS_BALANCE_SIZE), 0) AS DOUBLE) AS BUREAU_MONTHS_BALANCE_SIZE_SUM,
    AVG(STATUS_0) AS BUREAU_STATUS_0_MEAN,
    AVG(STATUS_1) AS BUREAU_STATUS_1_MEAN,
    AVG(STATUS_2) AS BUREAU_STATUS_2_MEAN,
    AVG(STATUS_3) AS BUREAU_STATUS_3_MEAN,
    AVG(STATUS_4) AS BUREAU_STATUS_4_MEAN,
    AVG(STATUS_5) AS BUREAU_STATUS_5_MEAN,
    AVG(STATUS_12345) AS BUREAU_STATUS_12345_MEAN,
    AVG(STATUS_C) AS BUREAU_STATUS_C_MEAN,
    AVG(STATUS_X) AS BUREAU_STATUS_X_MEAN,
    AVG(A_ACTIVE) AS BUREAU_CREDIT_ACTIVE_Active_MEAN,
    AVG(A_CLOSED) AS BUREAU_CREDIT_ACTIVE_Closed_MEAN,
    AVG(A_SOLD) AS BUREAU_CREDIT_ACTIVE_Sold_MEAN,
    AVG(T_CONSUMER) AS BUREAU_CREDIT_TYPE_Consumer_credit_MEAN,
    AVG(T_CARD) AS BUREAU_CREDIT_TYPE_Credit_card_MEAN,
    AVG(T_CAR) AS BUREAU_CREDIT_TYPE_Car_loan_MEAN,
    AVG(T_MORTGAGE) AS BUREAU_CREDIT_TYPE_Mortgage_MEAN,
    AVG(T_MICRO) AS BUREAU_CREDIT_TYPE_Microloan_MEAN
FROM b
GROUP BY SK_ID_CURR
