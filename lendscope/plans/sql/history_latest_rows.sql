-- Each applicant's latest card row and latest point-of-sale row; in a month with several rows the smallest one.
WITH card AS (
    SELECT SK_ID_CURR AS key, SK_ID_PREV AS CREDIT_SK_ID_PREV, MONTHS_BALANCE AS CREDIT_MONTHS_BALANCE, AMT_BALANCE AS CREDIT_AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL AS CREDIT_AMT_CREDIT_LIMIT_ACTUAL, AMT_DRAWINGS_ATM_CURRENT AS CREDIT_AMT_DRAWINGS_ATM_CURRENT, AMT_DRAWINGS_CURRENT AS CREDIT_AMT_DRAWINGS_CURRENT, AMT_DRAWINGS_OTHER_CURRENT AS CREDIT_AMT_DRAWINGS_OTHER_CURRENT, AMT_DRAWINGS_POS_CURRENT AS CREDIT_AMT_DRAWINGS_POS_CURRENT, AMT_INST_MIN_REGULARITY AS CREDIT_AMT_INST_MIN_REGULARITY, AMT_PAYMENT_CURRENT AS CREDIT_AMT_PAYMENT_CURRENT, AMT_PAYMENT_TOTAL_CURRENT AS CREDIT_AMT_PAYMENT_TOTAL_CURRENT, AMT_RECEIVABLE_PRINCIPAL AS CREDIT_AMT_RECEIVABLE_PRINCIPAL, AMT_TOTAL_RECEIVABLE AS CREDIT_AMT_TOTAL_RECEIVABLE, CNT_DRAWINGS_ATM_CURRENT AS CREDIT_CNT_DRAWINGS_ATM_CURRENT, CNT_DRAWINGS_CURRENT AS CREDIT_CNT_DRAWINGS_CURRENT, CNT_DRAWINGS_OTHER_CURRENT AS CREDIT_CNT_DRAWINGS_OTHER_CURRENT, CNT_DRAWINGS_POS_CURRENT AS CREDIT_CNT_DRAWINGS_POS_CURRENT, CNT_INSTALMENT_MATURE_CUM AS CREDIT_CNT_INSTALMENT_MATURE_CUM, NAME_CONTRACT_STATUS AS CREDIT_NAME_CONTRACT_STATUS, SK_DPD AS CREDIT_SK_DPD, SK_DPD_DEF AS CREDIT_SK_DPD_DEF
    FROM (SELECT * REPLACE (NULLIF(AMT_BALANCE, 'NaN'::DOUBLE) AS AMT_BALANCE, NULLIF(AMT_DRAWINGS_ATM_CURRENT, 'NaN'::DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT, NULLIF(AMT_DRAWINGS_CURRENT, 'NaN'::DOUBLE) AS AMT_DRAWINGS_CURRENT, NULLIF(AMT_DRAWINGS_OTHER_CURRENT, 'NaN'::DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT, NULLIF(AMT_DRAWINGS_POS_CURRENT, 'NaN'::DOUBLE) AS AMT_DRAWINGS_POS_CURRENT, NULLIF(AMT_INST_MIN_REGULARITY, 'NaN'::DOUBLE) AS AMT_INST_MIN_REGULARITY, NULLIF(AMT_PAYMENT_CURRENT, 'NaN'::DOUBLE) AS AMT_PAYMENT_CURRENT, NULLIF(AMT_PAYMENT_TOTAL_CURRENT, 'NaN'::DOUBLE) AS AMT_PAYMENT_TOTAL_CURRENT, NULLIF(AMT_RECEIVABLE_PRINCIPAL, 'NaN'::DOUBLE) AS AMT_RECEIVABLE_PRINCIPAL, NULLIF(AMT_TOTAL_RECEIVABLE, 'NaN'::DOUBLE) AS AMT_TOTAL_RECEIVABLE, NULLIF(CNT_INSTALMENT_MATURE_CUM, 'NaN'::DOUBLE) AS CNT_INSTALMENT_MATURE_CUM) FROM credit_card_balance)
    WHERE SK_ID_CURR IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE DESC NULLS LAST, NAME_CONTRACT_STATUS NULLS LAST, SK_ID_PREV NULLS LAST, MONTHS_BALANCE NULLS LAST, AMT_BALANCE NULLS LAST, AMT_CREDIT_LIMIT_ACTUAL NULLS LAST, AMT_DRAWINGS_ATM_CURRENT NULLS LAST, AMT_DRAWINGS_CURRENT NULLS LAST, AMT_DRAWINGS_OTHER_CURRENT NULLS LAST, AMT_DRAWINGS_POS_CURRENT NULLS LAST, AMT_INST_MIN_REGULARITY NULLS LAST, AMT_PAYMENT_CURRENT NULLS LAST, AMT_PAYMENT_TOTAL_CURRENT NULLS LAST, AMT_RECEIVABLE_PRINCIPAL NULLS LAST, AMT_TOTAL_RECEIVABLE NULLS LAST, CNT_DRAWINGS_ATM_CURRENT NULLS LAST, CNT_DRAWINGS_CURRENT NULLS LAST, CNT_DRAWINGS_OTHER_CURRENT NULLS LAST, CNT_DRAWINGS_POS_CURRENT NULLS LAST, CNT_INSTALMENT_MATURE_CUM NULLS LAST, SK_DPD NULLS LAST, SK_DPD_DEF NULLS LAST) = 1
), pos AS (
    SELECT SK_ID_CURR AS key, SK_ID_PREV AS PCB_SK_ID_PREV, MONTHS_BALANCE AS PCB_MONTHS_BALANCE, CNT_INSTALMENT AS PCB_CNT_INSTALMENT, CNT_INSTALMENT_FUTURE AS PCB_CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS AS PCB_NAME_CONTRACT_STATUS, SK_DPD AS PCB_SK_DPD, SK_DPD_DEF AS PCB_SK_DPD_DEF
    FROM (SELECT * REPLACE (NULLIF(CNT_INSTALMENT, 'NaN'::DOUBLE) AS CNT_INSTALMENT, NULLIF(CNT_INSTALMENT_FUTURE, 'NaN'::DOUBLE) AS CNT_INSTALMENT_FUTURE) FROM pos_cash_balance)
    WHERE SK_ID_CURR IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE DESC NULLS LAST, NAME_CONTRACT_STATUS NULLS LAST, SK_ID_PREV NULLS LAST, MONTHS_BALANCE NULLS LAST, CNT_INSTALMENT NULLS LAST, CNT_INSTALMENT_FUTURE NULLS LAST, SK_DPD NULLS LAST, SK_DPD_DEF NULLS LAST) = 1
)
SELECT COALESCE(card.key, pos.key) AS SK_ID_CURR, CREDIT_SK_ID_PREV, CREDIT_MONTHS_BALANCE, CREDIT_AMT_BALANCE, CREDIT_AMT_CREDIT_LIMIT_ACTUAL, CREDIT_AMT_DRAWINGS_ATM_CURRENT, CREDIT_AMT_DRAWINGS_CURRENT, CREDIT_AMT_DRAWINGS_OTHER_CURRENT, CREDIT_AMT_DRAWINGS_POS_CURRENT, CREDIT_AMT_INST_MIN_REGULARITY, CREDIT_AMT_PAYMENT_CURRENT, CREDIT_AMT_PAYMENT_TOTAL_CURRENT, CREDIT_AMT_RECEIVABLE_PRINCIPAL, CREDIT_AMT_TOTAL_RECEIVABLE, CREDIT_CNT_DRAWINGS_ATM_CURRENT, CREDIT_CNT_DRAWINGS_CURRENT, CREDIT_CNT_DRAWINGS_OTHER_CURRENT, CREDIT_CNT_DRAWINGS_POS_CURRENT, CREDIT_CNT_INSTALMENT_MATURE_CUM, CREDIT_NAME_CONTRACT_STATUS, CREDIT_SK_DPD, CREDIT_SK_DPD_DEF, PCB_SK_ID_PREV, PCB_MONTHS_BALANCE, PCB_CNT_INSTALMENT, PCB_CNT_INSTALMENT_FUTURE, PCB_NAME_CONTRACT_STATUS, PCB_SK_DPD, PCB_SK_DPD_DEF
FROM card FULL JOIN pos ON card.key = pos.key
