-- Moves of a credit's status from one month to the next; the smallest status of a month counts.
WITH monthly AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE AS m, MIN(STATUS) AS s
    FROM bureau_balance
    WHERE STATUS IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT a.s AS from_status, b.s AS to_status, COUNT(*) AS transitions
    FROM monthly a JOIN monthly b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.m = a.m + 1
    GROUP BY ALL
)
SELECT from_status, to_status, transitions, transitions / SUM(transitions) OVER (PARTITION BY from_status) AS share
FROM moves
