-- String columns of each applicant's latest month; ties go to the smallest text, NULL last.
SELECT SK_ID_CURR, NAME_CONTRACT_STATUS
FROM (
    SELECT SK_ID_CURR, NAME_CONTRACT_STATUS,
        ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE DESC, NAME_CONTRACT_STATUS ASC NULLS LAST) AS rn
    FROM credit_card_balance
    WHERE SK_ID_CURR IS NOT NULL
) ranked
WHERE rn = 1
