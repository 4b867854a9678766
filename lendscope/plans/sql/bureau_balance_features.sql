-- Per bureau credit: share of months in each status and month statistics.
SELECT
    SK_ID_BUREAU,
    AVG(CASE WHEN STATUS = '0' THEN 1e0 ELSE 0e0 END) AS STATUS_0,
    AVG(CASE WHEN STATUS = '1' THEN 1e0 ELSE 0e0 END) AS STATUS_1,
    AVG(CASE WHEN STATUS = '2' THEN 1e0 ELSE 0e0 END) AS STATUS_2,
    AVG(CASE WHEN STATUS = '3' THEN 1e0 ELSE 0e0 END) AS STATUS_3,
    AVG(CASE WHEN STATUS = '4' THEN 1e0 ELSE 0e0 END) AS STATUS_4,
    AVG(CASE WHEN STATUS = '5' THEN 1e0 ELSE 0e0 END) AS STATUS_5,
    AVG(CASE WHEN STATUS = 'C' THEN 1e0 ELSE 0e0 END) AS STATUS_C,
    AVG(CASE WHEN STATUS = 'X' THEN 1e0 ELSE 0e0 END) AS STATUS_X,
    MIN(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN,
    MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
    AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
    CAST(COUNT(*) AS BIGINT) AS MONTHS_BALANCE_SIZE
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
