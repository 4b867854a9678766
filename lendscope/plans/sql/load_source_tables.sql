-- Row and declared column counts of the eight raw tables.
SELECT 'application_train' AS table_name, COUNT(*) AS row_count, 59 AS column_count FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, COUNT(*) AS row_count, 58 AS column_count FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, COUNT(*) AS row_count, 17 AS column_count FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, COUNT(*) AS row_count, 3 AS column_count FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, COUNT(*) AS row_count, 33 AS column_count FROM previous_application
UNION ALL
SELECT 'credit_card_balance' AS table_name, COUNT(*) AS row_count, 22 AS column_count FROM credit_card_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, COUNT(*) AS row_count, 8 AS column_count FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, COUNT(*) AS row_count, 8 AS column_count FROM installments_payments
