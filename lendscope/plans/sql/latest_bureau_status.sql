-- Latest monthly status per applicant through the applicant's bureau credits.
SELECT SK_ID_CURR, MONTHS_BALANCE, STATUS
FROM (
    SELECT b.SK_ID_CURR, bb.MONTHS_BALANCE, bb.STATUS,
        ROW_NUMBER() OVER (PARTITION BY b.SK_ID_CURR ORDER BY bb.MONTHS_BALANCE DESC, bb.STATUS ASC NULLS LAST) AS rn
    FROM bureau_balance bb
    JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU
    WHERE b.SK_ID_CURR IS NOT NULL
) ranked
WHERE rn = 1
