-- Row, repeated-row, orphan-row and NULL-key counts of each history table against its parent.
SELECT 'bureau' AS child_table, 'applications' AS parent_table, 'SK_ID_CURR' AS key_column,
    (SELECT COUNT(*) FROM bureau) AS row_count,
    (SELECT COUNT(*) FROM bureau) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau) d) AS repeated_rows,
    (SELECT COUNT(*) FROM bureau WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM bureau WHERE SK_ID_CURR IS NULL) AS null_keys
UNION ALL
SELECT 'bureau_balance' AS child_table, 'bureau' AS parent_table, 'SK_ID_BUREAU' AS key_column,
    (SELECT COUNT(*) FROM bureau_balance) AS row_count,
    (SELECT COUNT(*) FROM bureau_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bureau_balance) d) AS repeated_rows,
    (SELECT COUNT(*) FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU NOT IN (SELECT k FROM (SELECT SK_ID_BUREAU AS k FROM bureau) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM bureau_balance WHERE SK_ID_BUREAU IS NULL) AS null_keys
UNION ALL
SELECT 'previous_application' AS child_table, 'applications' AS parent_table, 'SK_ID_CURR' AS key_column,
    (SELECT COUNT(*) FROM previous_application) AS row_count,
    (SELECT COUNT(*) FROM previous_application) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM previous_application) d) AS repeated_rows,
    (SELECT COUNT(*) FROM previous_application WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM previous_application WHERE SK_ID_CURR IS NULL) AS null_keys
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'previous_application' AS parent_table, 'SK_ID_PREV' AS key_column,
    (SELECT COUNT(*) FROM credit_card_balance) AS row_count,
    (SELECT COUNT(*) FROM credit_card_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM credit_card_balance) d) AS repeated_rows,
    (SELECT COUNT(*) FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM credit_card_balance WHERE SK_ID_PREV IS NULL) AS null_keys
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'previous_application' AS parent_table, 'SK_ID_PREV' AS key_column,
    (SELECT COUNT(*) FROM pos_cash_balance) AS row_count,
    (SELECT COUNT(*) FROM pos_cash_balance) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pos_cash_balance) d) AS repeated_rows,
    (SELECT COUNT(*) FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM pos_cash_balance WHERE SK_ID_PREV IS NULL) AS null_keys
UNION ALL
SELECT 'installments_payments' AS child_table, 'previous_application' AS parent_table, 'SK_ID_PREV' AS key_column,
    (SELECT COUNT(*) FROM installments_payments) AS row_count,
    (SELECT COUNT(*) FROM installments_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM installments_payments) d) AS repeated_rows,
    (SELECT COUNT(*) FROM installments_payments WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) p WHERE k IS NOT NULL)) AS orphan_rows,
    (SELECT COUNT(*) FROM installments_payments WHERE SK_ID_PREV IS NULL) AS null_keys
