-- Every value of every string column of the six history tables, with its row count.
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value, 'CREDIT_ACTIVE_' || CREDIT_ACTIVE AS indicator_name, COUNT(*) AS row_count FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL GROUP BY CREDIT_ACTIVE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, CREDIT_CURRENCY AS value, 'CREDIT_CURRENCY_' || CREDIT_CURRENCY AS indicator_name, COUNT(*) AS row_count FROM bureau WHERE CREDIT_CURRENCY IS NOT NULL GROUP BY CREDIT_CURRENCY
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, CREDIT_TYPE AS value, 'CREDIT_TYPE_' || CREDIT_TYPE AS indicator_name, COUNT(*) AS row_count FROM bureau WHERE CREDIT_TYPE IS NOT NULL GROUP BY CREDIT_TYPE
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, STATUS AS value, 'STATUS_' || STATUS AS indicator_name, COUNT(*) AS row_count FROM bureau_balance WHERE STATUS IS NOT NULL GROUP BY STATUS
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, 'NAME_CONTRACT_TYPE_' || NAME_CONTRACT_TYPE AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS value, 'WEEKDAY_APPR_PROCESS_START_' || WEEKDAY_APPR_PROCESS_START AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, FLAG_LAST_APPL_PER_CONTRACT AS value, 'FLAG_LAST_APPL_PER_CONTRACT_' || FLAG_LAST_APPL_PER_CONTRACT AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL GROUP BY FLAG_LAST_APPL_PER_CONTRACT
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, NAME_CASH_LOAN_PURPOSE AS value, 'NAME_CASH_LOAN_PURPOSE_' || NAME_CASH_LOAN_PURPOSE AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL GROUP BY NAME_CASH_LOAN_PURPOSE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, NAME_PAYMENT_TYPE AS value, 'NAME_PAYMENT_TYPE_' || NAME_PAYMENT_TYPE AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_PAYMENT_TYPE IS NOT NULL GROUP BY NAME_PAYMENT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, CODE_REJECT_REASON AS value, 'CODE_REJECT_REASON_' || CODE_REJECT_REASON AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE CODE_REJECT_REASON IS NOT NULL GROUP BY CODE_REJECT_REASON
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, NAME_CLIENT_TYPE AS value, 'NAME_CLIENT_TYPE_' || NAME_CLIENT_TYPE AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_CLIENT_TYPE IS NOT NULL GROUP BY NAME_CLIENT_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, NAME_GOODS_CATEGORY AS value, 'NAME_GOODS_CATEGORY_' || NAME_GOODS_CATEGORY AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_GOODS_CATEGORY IS NOT NULL GROUP BY NAME_GOODS_CATEGORY
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, CHANNEL_TYPE AS value, 'CHANNEL_TYPE_' || CHANNEL_TYPE AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE CHANNEL_TYPE IS NOT NULL GROUP BY CHANNEL_TYPE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, NAME_SELLER_INDUSTRY AS value, 'NAME_SELLER_INDUSTRY_' || NAME_SELLER_INDUSTRY AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_SELLER_INDUSTRY IS NOT NULL GROUP BY NAME_SELLER_INDUSTRY
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, NAME_YIELD_GROUP AS value, 'NAME_YIELD_GROUP_' || NAME_YIELD_GROUP AS indicator_name, COUNT(*) AS row_count FROM previous_application WHERE NAME_YIELD_GROUP IS NOT NULL GROUP BY NAME_YIELD_GROUP
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, COUNT(*) AS row_count FROM credit_card_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, COUNT(*) AS row_count FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
