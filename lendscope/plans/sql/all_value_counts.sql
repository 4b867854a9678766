-- Value counts of every string column of earlier applications.
WITH long AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_SELLER_INDUSTRY, NAME_YIELD_GROUP FROM previous_application) ON NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_SELLER_INDUSTRY, NAME_YIELD_GROUP INTO NAME column_name VALUE value)
SELECT column_name, value, COUNT(*) AS count, 100e0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY column_name) AS percent
FROM long
GROUP BY column_name, value
