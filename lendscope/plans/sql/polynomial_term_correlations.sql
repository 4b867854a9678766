-- Correlation of each polynomial term with the label over training rows, ranked from most positive; NULL for constant terms.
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
),
p AS (
    SELECT f.TARGET, 1e0 AS ONE, 1e0 * f.EXT_SOURCE_1 AS EXT_SOURCE_1, 1e0 * f.EXT_SOURCE_2 AS EXT_SOURCE_2, 1e0 * f.EXT_SOURCE_3 AS EXT_SOURCE_3, 1e0 * f.DAYS_BIRTH AS DAYS_BIRTH, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 AS EXT_SOURCE_1_POW2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 AS EXT_SOURCE_1__EXT_SOURCE_2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_3, 1e0 * f.EXT_SOURCE_1 * f.DAYS_BIRTH AS EXT_SOURCE_1__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_2_POW2, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_2__EXT_SOURCE_3, 1e0 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_2__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_3_POW2, 1e0 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_3__DAYS_BIRTH, 1e0 * f.DAYS_BIRTH * f.DAYS_BIRTH AS DAYS_BIRTH_POW2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 AS EXT_SOURCE_1_POW3, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 AS EXT_SOURCE_1_POW2__EXT_SOURCE_2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 AS EXT_SOURCE_1_POW2__EXT_SOURCE_3, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_1 * f.DAYS_BIRTH AS EXT_SOURCE_1_POW2__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_1__EXT_SOURCE_2_POW2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_1__EXT_SOURCE_3_POW2, 1e0 * f.EXT_SOURCE_1 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_1 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_1__DAYS_BIRTH_POW2, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 AS EXT_SOURCE_2_POW3, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 AS EXT_SOURCE_2_POW2__EXT_SOURCE_3, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_2 * f.DAYS_BIRTH AS EXT_SOURCE_2_POW2__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_2__EXT_SOURCE_3_POW2, 1e0 * f.EXT_SOURCE_2 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_2 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_2__DAYS_BIRTH_POW2, 1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 AS EXT_SOURCE_3_POW3, 1e0 * f.EXT_SOURCE_3 * f.EXT_SOURCE_3 * f.DAYS_BIRTH AS EXT_SOURCE_3_POW2__DAYS_BIRTH, 1e0 * f.EXT_SOURCE_3 * f.DAYS_BIRTH * f.DAYS_BIRTH AS EXT_SOURCE_3__DAYS_BIRTH_POW2, 1e0 * f.DAYS_BIRTH * f.DAYS_BIRTH * f.DAYS_BIRTH AS DAYS_BIRTH_POW3 FROM f WHERE f.TARGET IS NOT NULL
),
c AS (
    SELECT UNNEST([
        struct_pack(term := 'ONE', r := CASE WHEN REGR_COUNT(TARGET, ONE) < 2 OR REGR_SXX(TARGET, ONE) = 0 OR REGR_SYY(TARGET, ONE) = 0 THEN NULL ELSE REGR_SXY(TARGET, ONE) / SQRT(REGR_SXX(TARGET, ONE) * REGR_SYY(TARGET, ONE)) END),
        struct_pack(term := 'EXT_SOURCE_1', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1) * REGR_SYY(TARGET, EXT_SOURCE_1)) END),
        struct_pack(term := 'EXT_SOURCE_2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2) * REGR_SYY(TARGET, EXT_SOURCE_2)) END),
        struct_pack(term := 'EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_3)) END),
        struct_pack(term := 'DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, DAYS_BIRTH) * REGR_SYY(TARGET, DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_1_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1_POW2) * REGR_SYY(TARGET, EXT_SOURCE_1_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3)) END),
        struct_pack(term := 'EXT_SOURCE_1__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_1__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_2_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2_POW2) * REGR_SYY(TARGET, EXT_SOURCE_2_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_2__EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2__EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3)) END),
        struct_pack(term := 'EXT_SOURCE_2__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_2__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_3_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3_POW2) * REGR_SYY(TARGET, EXT_SOURCE_3_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_3__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_3__DAYS_BIRTH)) END),
        struct_pack(term := 'DAYS_BIRTH_POW2', r := CASE WHEN REGR_COUNT(TARGET, DAYS_BIRTH_POW2) < 2 OR REGR_SXX(TARGET, DAYS_BIRTH_POW2) = 0 OR REGR_SYY(TARGET, DAYS_BIRTH_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_BIRTH_POW2) / SQRT(REGR_SXX(TARGET, DAYS_BIRTH_POW2) * REGR_SYY(TARGET, DAYS_BIRTH_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_1_POW3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1_POW3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1_POW3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1_POW3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1_POW3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1_POW3) * REGR_SYY(TARGET, EXT_SOURCE_1_POW3)) END),
        struct_pack(term := 'EXT_SOURCE_1_POW2__EXT_SOURCE_2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2) * REGR_SYY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_2)) END),
        struct_pack(term := 'EXT_SOURCE_1_POW2__EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_1_POW2__EXT_SOURCE_3)) END),
        struct_pack(term := 'EXT_SOURCE_1_POW2__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_1_POW2__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_2_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__EXT_SOURCE_3)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_2__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_3_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_1__EXT_SOURCE_3__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_1__DAYS_BIRTH_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2) * REGR_SYY(TARGET, EXT_SOURCE_1__DAYS_BIRTH_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_2_POW3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2_POW3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2_POW3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2_POW3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2_POW3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2_POW3) * REGR_SYY(TARGET, EXT_SOURCE_2_POW3)) END),
        struct_pack(term := 'EXT_SOURCE_2_POW2__EXT_SOURCE_3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_2_POW2__EXT_SOURCE_3)) END),
        struct_pack(term := 'EXT_SOURCE_2_POW2__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_2_POW2__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_2__EXT_SOURCE_3_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2) * REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_2__EXT_SOURCE_3__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_2__DAYS_BIRTH_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2) * REGR_SYY(TARGET, EXT_SOURCE_2__DAYS_BIRTH_POW2)) END),
        struct_pack(term := 'EXT_SOURCE_3_POW3', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3_POW3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3_POW3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3_POW3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3_POW3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3_POW3) * REGR_SYY(TARGET, EXT_SOURCE_3_POW3)) END),
        struct_pack(term := 'EXT_SOURCE_3_POW2__DAYS_BIRTH', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH) * REGR_SYY(TARGET, EXT_SOURCE_3_POW2__DAYS_BIRTH)) END),
        struct_pack(term := 'EXT_SOURCE_3__DAYS_BIRTH_POW2', r := CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2) * REGR_SYY(TARGET, EXT_SOURCE_3__DAYS_BIRTH_POW2)) END),
        struct_pack(term := 'DAYS_BIRTH_POW3', r := CASE WHEN REGR_COUNT(TARGET, DAYS_BIRTH_POW3) < 2 OR REGR_SXX(TARGET, DAYS_BIRTH_POW3) = 0 OR REGR_SYY(TARGET, DAYS_BIRTH_POW3) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_BIRTH_POW3) / SQRT(REGR_SXX(TARGET, DAYS_BIRTH_POW3) * REGR_SYY(TARGET, DAYS_BIRTH_POW3)) END)
    ], recursive := true)
    FROM p
)
SELECT term, r, CASE WHEN r IS NULL THEN NULL ELSE CAST(ROW_NUMBER() OVER (ORDER BY r IS NULL, r DESC, term) AS INTEGER) END AS rank
FROM c
