-- Rows per training applicant in four history tables; NULL when the applicant has none.
WITH b AS (SELECT SK_ID_CURR, COUNT(*) AS c FROM bureau GROUP BY SK_ID_CURR),
cc AS (SELECT SK_ID_CURR, COUNT(*) AS c FROM credit_card_balance GROUP BY SK_ID_CURR),
pc AS (SELECT SK_ID_CURR, COUNT(*) AS c FROM pos_cash_balance GROUP BY SK_ID_CURR),
ip AS (SELECT SK_ID_CURR, COUNT(*) AS c FROM installments_payments GROUP BY SK_ID_CURR)
SELECT
    t.SK_ID_CURR,
    b.c AS SK_ID_CURR_CNT_BUREAU,
    cc.c AS SK_ID_CURR_CNT_CRED_CARD,
    pc.c AS SK_ID_CURR_CNT_POS_CASH,
    ip.c AS SK_ID_CURR_CNT_INSTALL
FROM application_train t
LEFT JOIN b ON t.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN cc ON t.SK_ID_CURR = cc.SK_ID_CURR
LEFT JOIN pc ON t.SK_ID_CURR = pc.SK_ID_CURR
LEFT JOIN ip ON t.SK_ID_CURR = ip.SK_ID_CURR
