-- Pearson correlation for every ordered pair over pairwise-complete rows.
SELECT 'TARGET' AS col_a, 'TARGET' AS col_b, CAST(REGR_COUNT(TARGET, TARGET) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, TARGET) < 2 OR REGR_SXX(TARGET, TARGET) = 0 OR REGR_SYY(TARGET, TARGET) = 0 THEN NULL ELSE REGR_SXY(TARGET, TARGET) / SQRT(REGR_SXX(TARGET, TARGET) * REGR_SYY(TARGET, TARGET)) END AS r FROM application_train
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_1' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_1, TARGET) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_1, TARGET) < 2 OR REGR_SXX(EXT_SOURCE_1, TARGET) = 0 OR REGR_SYY(EXT_SOURCE_1, TARGET) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_1, TARGET) / SQRT(REGR_SXX(EXT_SOURCE_1, TARGET) * REGR_SYY(EXT_SOURCE_1, TARGET)) END AS r FROM application_train
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_2' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_2, TARGET) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_2, TARGET) < 2 OR REGR_SXX(EXT_SOURCE_2, TARGET) = 0 OR REGR_SYY(EXT_SOURCE_2, TARGET) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_2, TARGET) / SQRT(REGR_SXX(EXT_SOURCE_2, TARGET) * REGR_SYY(EXT_SOURCE_2, TARGET)) END AS r FROM application_train
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_3' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_3, TARGET) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_3, TARGET) < 2 OR REGR_SXX(EXT_SOURCE_3, TARGET) = 0 OR REGR_SYY(EXT_SOURCE_3, TARGET) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_3, TARGET) / SQRT(REGR_SXX(EXT_SOURCE_3, TARGET) * REGR_SYY(EXT_SOURCE_3, TARGET)) END AS r FROM application_train
UNION ALL
SELECT 'TARGET' AS col_a, 'DAYS_BIRTH' AS col_b, CAST(REGR_COUNT(DAYS_BIRTH, TARGET) AS BIGINT) AS n, CASE WHEN REGR_COUNT(DAYS_BIRTH, TARGET) < 2 OR REGR_SXX(DAYS_BIRTH, TARGET) = 0 OR REGR_SYY(DAYS_BIRTH, TARGET) = 0 THEN NULL ELSE REGR_SXY(DAYS_BIRTH, TARGET) / SQRT(REGR_SXX(DAYS_BIRTH, TARGET) * REGR_SYY(DAYS_BIRTH, TARGET)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'TARGET' AS col_b, CAST(REGR_COUNT(TARGET, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_1) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_1) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_1) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_1) * REGR_SYY(TARGET, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_1' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_1) < 2 OR REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_1) = 0 OR REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_1, EXT_SOURCE_1) / SQRT(REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_1) * REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_2' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_1) < 2 OR REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_1) = 0 OR REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_2, EXT_SOURCE_1) / SQRT(REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_1) * REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_3' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_1) < 2 OR REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_1) = 0 OR REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_3, EXT_SOURCE_1) / SQRT(REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_1) * REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'DAYS_BIRTH' AS col_b, CAST(REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_1) AS BIGINT) AS n, CASE WHEN REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_1) < 2 OR REGR_SXX(DAYS_BIRTH, EXT_SOURCE_1) = 0 OR REGR_SYY(DAYS_BIRTH, EXT_SOURCE_1) = 0 THEN NULL ELSE REGR_SXY(DAYS_BIRTH, EXT_SOURCE_1) / SQRT(REGR_SXX(DAYS_BIRTH, EXT_SOURCE_1) * REGR_SYY(DAYS_BIRTH, EXT_SOURCE_1)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'TARGET' AS col_b, CAST(REGR_COUNT(TARGET, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_2) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_2) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_2) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_2) * REGR_SYY(TARGET, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_1' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_2) < 2 OR REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_2) = 0 OR REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_1, EXT_SOURCE_2) / SQRT(REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_2) * REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_2' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_2) < 2 OR REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_2) = 0 OR REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_2, EXT_SOURCE_2) / SQRT(REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_2) * REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_3' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_2) < 2 OR REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_2) = 0 OR REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_3, EXT_SOURCE_2) / SQRT(REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_2) * REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'DAYS_BIRTH' AS col_b, CAST(REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_2) AS BIGINT) AS n, CASE WHEN REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_2) < 2 OR REGR_SXX(DAYS_BIRTH, EXT_SOURCE_2) = 0 OR REGR_SYY(DAYS_BIRTH, EXT_SOURCE_2) = 0 THEN NULL ELSE REGR_SXY(DAYS_BIRTH, EXT_SOURCE_2) / SQRT(REGR_SXX(DAYS_BIRTH, EXT_SOURCE_2) * REGR_SYY(DAYS_BIRTH, EXT_SOURCE_2)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'TARGET' AS col_b, CAST(REGR_COUNT(TARGET, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, EXT_SOURCE_3) < 2 OR REGR_SXX(TARGET, EXT_SOURCE_3) = 0 OR REGR_SYY(TARGET, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(TARGET, EXT_SOURCE_3) / SQRT(REGR_SXX(TARGET, EXT_SOURCE_3) * REGR_SYY(TARGET, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_1' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_1, EXT_SOURCE_3) < 2 OR REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_3) = 0 OR REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_1, EXT_SOURCE_3) / SQRT(REGR_SXX(EXT_SOURCE_1, EXT_SOURCE_3) * REGR_SYY(EXT_SOURCE_1, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_2' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_2, EXT_SOURCE_3) < 2 OR REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_3) = 0 OR REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_2, EXT_SOURCE_3) / SQRT(REGR_SXX(EXT_SOURCE_2, EXT_SOURCE_3) * REGR_SYY(EXT_SOURCE_2, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_3' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_3, EXT_SOURCE_3) < 2 OR REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_3) = 0 OR REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_3, EXT_SOURCE_3) / SQRT(REGR_SXX(EXT_SOURCE_3, EXT_SOURCE_3) * REGR_SYY(EXT_SOURCE_3, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'DAYS_BIRTH' AS col_b, CAST(REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_3) AS BIGINT) AS n, CASE WHEN REGR_COUNT(DAYS_BIRTH, EXT_SOURCE_3) < 2 OR REGR_SXX(DAYS_BIRTH, EXT_SOURCE_3) = 0 OR REGR_SYY(DAYS_BIRTH, EXT_SOURCE_3) = 0 THEN NULL ELSE REGR_SXY(DAYS_BIRTH, EXT_SOURCE_3) / SQRT(REGR_SXX(DAYS_BIRTH, EXT_SOURCE_3) * REGR_SYY(DAYS_BIRTH, EXT_SOURCE_3)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'TARGET' AS col_b, CAST(REGR_COUNT(TARGET, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(TARGET, DAYS_BIRTH) < 2 OR REGR_SXX(TARGET, DAYS_BIRTH) = 0 OR REGR_SYY(TARGET, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(TARGET, DAYS_BIRTH) / SQRT(REGR_SXX(TARGET, DAYS_BIRTH) * REGR_SYY(TARGET, DAYS_BIRTH)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_1' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_1, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_1, DAYS_BIRTH) < 2 OR REGR_SXX(EXT_SOURCE_1, DAYS_BIRTH) = 0 OR REGR_SYY(EXT_SOURCE_1, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_1, DAYS_BIRTH) / SQRT(REGR_SXX(EXT_SOURCE_1, DAYS_BIRTH) * REGR_SYY(EXT_SOURCE_1, DAYS_BIRTH)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_2' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_2, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_2, DAYS_BIRTH) < 2 OR REGR_SXX(EXT_SOURCE_2, DAYS_BIRTH) = 0 OR REGR_SYY(EXT_SOURCE_2, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_2, DAYS_BIRTH) / SQRT(REGR_SXX(EXT_SOURCE_2, DAYS_BIRTH) * REGR_SYY(EXT_SOURCE_2, DAYS_BIRTH)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_3' AS col_b, CAST(REGR_COUNT(EXT_SOURCE_3, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(EXT_SOURCE_3, DAYS_BIRTH) < 2 OR REGR_SXX(EXT_SOURCE_3, DAYS_BIRTH) = 0 OR REGR_SYY(EXT_SOURCE_3, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(EXT_SOURCE_3, DAYS_BIRTH) / SQRT(REGR_SXX(EXT_SOURCE_3, DAYS_BIRTH) * REGR_SYY(EXT_SOURCE_3, DAYS_BIRTH)) END AS r FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'DAYS_BIRTH' AS col_b, CAST(REGR_COUNT(DAYS_BIRTH, DAYS_BIRTH) AS BIGINT) AS n, CASE WHEN REGR_COUNT(DAYS_BIRTH, DAYS_BIRTH) < 2 OR REGR_SXX(DAYS_BIRTH, DAYS_BIRTH) = 0 OR REGR_SYY(DAYS_BIRTH, DAYS_BIRTH) = 0 THEN NULL ELSE REGR_SXY(DAYS_BIRTH, DAYS_BIRTH) / SQRT(REGR_SXX(DAYS_BIRTH, DAYS_BIRTH) * REGR_SYY(DAYS_BIRTH, DAYS_BIRTH)) END AS r FROM application_train
