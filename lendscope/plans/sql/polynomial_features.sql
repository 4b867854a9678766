-- Monomials up to degree 3 of the external scores and absolute age, gaps filled with training medians.
WITH med AS (
    SELECT quantile_cont(EXT_SOURCE_1, 0.5) AS m1, quantile_cont(EXT_SOURCE_2, 0.5) AS m2,
        quantile_cont(EXT_SOURCE_3, 0.5) AS m3, quantile_cont(ABS(DAYS_BIRTH), 0.5) AS m4
    FROM application_train
),
apps AS (
    SELECT SK_ID_CURR, TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_BIRTH FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, NULL, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_BIRTH FROM application_test
),
f AS (
    SELECT SK_ID_CURR, CAST(TARGET AS INTEGER) AS TARGET,
        COALESCE(EXT_SOURCE_1, m1) AS EXT_SOURCE_1, COALESCE(EXT_SOURCE_2, m2) AS EXT_SOURCE_2,
        COALESCE(EXT_SOURCE_3, m3) AS EXT_SOURCE_3, COALESCE(CAST(ABS(DAYS_BIRTH) AS DOUBLE), m4) AS DAYS_BIRTH
    FROM apps, med
)
SELECT f.SK_ID_CURR, f.TARGET,
    1e0 AS ONE,
    1e0 * f.EXT_SOURCE_1 AS EXT_SOURCE_1,
    1e0 * f.EXT_SOURCE_2 AS EXT_SOURCE_2,
    1e0 * f.EXT_SOURCE_3 AS EXT_SOURCE_3,
    1e0 * f.DAYS_BIRTH AS DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 AS EXT_SOURCE_1_POW2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 AS EXT_SOURCE_1__EXT_SOURCE_2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_3,
    1e0 * f.EXT_SOURCE_1 * f.DAYS_BIRTH AS EXT_SOURCE_1__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_2_POW2,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_2__EXT_SOURCE_3,
    1e0 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_2__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_3_POW2,
    1e0 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_3__DAYS_BIRTH,
    1e0 * f.DAYS_BIRTH * f.DAYS_BIRTH AS DAYS_BIRTH_POW2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 AS EXT_SOURCE_1_POW3,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 AS EXT_SOURCE_1_POW2__EXT_SOURCE_2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 AS EXT_SOURCE_1_POW2__EXT_SOURCE_3,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.DAYS_BIRTH AS EXT_SOURCE_1_POW2__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_1__EXT_SOURCE_2_POW2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_3_POW2,
    1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_1 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_1__DAYS_BIRTH_POW2,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_2_POW3,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_2_POW2__EXT_SOURCE_3,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_2_POW2__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_2__EXT_SOURCE_3_POW2,
    1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_2 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_2__DAYS_BIRTH_POW2,
    1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_3_POW3,
    1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_3_POW2__DAYS_BIRTH,
    1e0 * f.EXT_SOURCE_3 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_3__DAYS_BIRTH_POW2,
    1e0 * f.DAYS_BIRTH * f.DAYS_BIRTH * f.DAYS_BIRTH AS DAYS_BIRTH_POW3
FROM f
