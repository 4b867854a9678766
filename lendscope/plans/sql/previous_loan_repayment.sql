-- Instalments of each earlier loan; parts of one instalment are due once and rows repeated in full count once.
WITH parts AS (
    SELECT DISTINCT * FROM installments_payments
), instalments AS (
    SELECT SK_ID_PREV, AMT_INSTALMENT, SUM(AMT_PAYMENT) AS paid, MAX(DAYS_ENTRY_PAYMENT) - DAYS_INSTALMENT AS late
    FROM parts
    GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
), loans AS (
    SELECT SK_ID_PREV, COUNT(*) AS instalments, COUNT(*) FILTER (paid IS NULL) AS unpaid_instalments,
        COUNT(*) FILTER (late > 0) AS late_instalments, MAX(late) AS max_days_late,
        SUM(AMT_INSTALMENT) AS amount_due, SUM(paid) AS amount_paid
    FROM instalments
    GROUP BY SK_ID_PREV
)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.NAME_CONTRACT_STATUS, p.AMT_CREDIT,
    COALESCE(instalments, 0) AS instalments, COALESCE(unpaid_instalments, 0) AS unpaid_instalments,
    COALESCE(late_instalments, 0) AS late_instalments, max_days_late,
    COALESCE(amount_due, 0) AS amount_due, COALESCE(amount_paid, 0) AS amount_paid
FROM previous_application p LEFT JOIN loans l ON p.SK_ID_PREV = l.SK_ID_PREV
