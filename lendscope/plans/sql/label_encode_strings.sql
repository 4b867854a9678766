-- Sorted codes of every string column of earlier applications, NULL coded as the text 'NULL'.
WITH long AS (
    SELECT column_name, value FROM previous_application UNPIVOT INCLUDE NULLS (value FOR column_name IN (NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_SELLER_INDUSTRY, NAME_YIELD_GROUP))
),
d AS (SELECT DISTINCT column_name, COALESCE(value, 'NULL') AS value FROM long)
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM d
