-- Most frequent sorted code (NULL coded as the text 'NULL') of each string column per applicant; ties to the smallest code.
WITH ids AS (SELECT DISTINCT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL),
codes_0 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_CONTRACT_TYPE, 'NULL') AS v FROM previous_application) d
),
mode_0 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_0 k ON COALESCE(p.NAME_CONTRACT_TYPE, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_1 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(WEEKDAY_APPR_PROCESS_START, 'NULL') AS v FROM previous_application) d
),
mode_1 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_1 k ON COALESCE(p.WEEKDAY_APPR_PROCESS_START, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_2 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(FLAG_LAST_APPL_PER_CONTRACT, 'NULL') AS v FROM previous_application) d
),
mode_2 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_2 k ON COALESCE(p.FLAG_LAST_APPL_PER_CONTRACT, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_3 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_CASH_LOAN_PURPOSE, 'NULL') AS v FROM previous_application) d
),
mode_3 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_3 k ON COALESCE(p.NAME_CASH_LOAN_PURPOSE, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_4 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_CONTRACT_STATUS, 'NULL') AS v FROM previous_application) d
),
mode_4 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_4 k ON COALESCE(p.NAME_CONTRACT_STATUS, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_5 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_PAYMENT_TYPE, 'NULL') AS v FROM previous_application) d
),
mode_5 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_5 k ON COALESCE(p.NAME_PAYMENT_TYPE, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_6 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(CODE_REJECT_REASON, 'NULL') AS v FROM previous_application) d
),
mode_6 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_6 k ON COALESCE(p.CODE_REJECT_REASON, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_7 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_CLIENT_TYPE, 'NULL') AS v FROM previous_application) d
),
mode_7 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_7 k ON COALESCE(p.NAME_CLIENT_TYPE, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_8 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_GOODS_CATEGORY, 'NULL') AS v FROM previous_application) d
),
mode_8 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_8 k ON COALESCE(p.NAME_GOODS_CATEGORY, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_9 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(CHANNEL_TYPE, 'NULL') AS v FROM previous_application) d
),
mode_9 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_9 k ON COALESCE(p.CHANNEL_TYPE, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_10 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_SELLER_INDUSTRY, 'NULL') AS v FROM previous_application) d
),
mode_10 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_10 k ON COALESCE(p.NAME_SELLER_INDUSTRY, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
),
codes_11 AS (
    SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS VARCHAR) AS code
    FROM (SELECT DISTINCT COALESCE(NAME_YIELD_GROUP, 'NULL') AS v FROM previous_application) d
),
mode_11 AS (
    SELECT SK_ID_CURR, code FROM (
        SELECT p.SK_ID_CURR, k.code,
            ROW_NUMBER() OVER (PARTITION BY p.SK_ID_CURR ORDER BY COUNT(*) DESC, CAST(k.code AS INTEGER)) AS rn
        FROM previous_application p JOIN codes_11 k ON COALESCE(p.NAME_YIELD_GROUP, 'NULL') = k.v
        WHERE p.SK_ID_CURR IS NOT NULL
        GROUP BY p.SK_ID_CURR, k.code
    ) r WHERE rn = 1
)
SELECT ids.SK_ID_CURR,
    mode_0.code AS NAME_CONTRACT_TYPE,
    mode_1.code AS WEEKDAY_APPR_PROCESS_START,
    mode_2.code AS FLAG_LAST_APPL_PER_CONTRACT,
    mode_3.code AS NAME_CASH_LOAN_PURPOSE,
    mode_4.code AS NAME_CONTRACT_STATUS,
    mode_5.code AS NAME_PAYMENT_TYPE,
    mode_6.code AS CODE_REJECT_REASON,
    mode_7.code AS NAME_CLIENT_TYPE,
    mode_8.code AS NAME_GOODS_CATEGORY,
    mode_9.code AS CHANNEL_TYPE,
    mode_10.code AS NAME_SELLER_INDUSTRY,
    mode_11.code AS NAME_YIELD_GROUP
FROM ids
JOIN mode_0 ON ids.SK_ID_CURR = mode_0.SK_ID_CURR
JOIN mode_1 ON ids.SK_ID_CURR = mode_1.SK_ID_CURR
JOIN mode_2 ON ids.SK_ID_CURR = mode_2.SK_ID_CURR
JOIN mode_3 ON ids.SK_ID_CURR = mode_3.SK_ID_CURR
JOIN mode_4 ON ids.SK_ID_CURR = mode_4.SK_ID_CURR
JOIN mode_5 ON ids.SK_ID_CURR = mode_5.SK_ID_CURR
JOIN mode_6 ON ids.SK_ID_CURR = mode_6.SK_ID_CURR
JOIN mode_7 ON ids.SK_ID_CURR = mode_7.SK_ID_CURR
JOIN mode_8 ON ids.SK_ID_CURR = mode_8.SK_ID_CURR
JOIN mode_9 ON ids.SK_ID_CURR = mode_9.SK_ID_CURR
JOIN mode_10 ON ids.SK_ID_CURR = mode_10.SK_ID_CURR
JOIN mode_11 ON ids.SK_ID_CURR = mode_11.SK_ID_CURR
