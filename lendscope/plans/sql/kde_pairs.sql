-- Two-dimensional Gaussian densities per label for every pair of the external scores and age, on complete rows:
-- bandwidth s n^(-1/6) per axis, a 50 x 50 grid from min - 3h to max + 3h.
WITH c AS (
    SELECT TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, ABS(DAYS_BIRTH) / 365e0 AS YEARS_BIRTH
    FROM application_train
    WHERE TARGET IS NOT NULL AND EXT_SOURCE_1 IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND EXT_SOURCE_3 IS NOT NULL AND DAYS_BIRTH IS NOT NULL
),
v AS (
    SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_2' AS col_b, TARGET, EXT_SOURCE_1 AS xa, EXT_SOURCE_2 AS xb FROM c
    UNION ALL SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_3' AS col_b, TARGET, EXT_SOURCE_1 AS xa, EXT_SOURCE_3 AS xb FROM c
    UNION ALL SELECT 'EXT_SOURCE_1' AS col_a, 'YEARS_BIRTH' AS col_b, TARGET, EXT_SOURCE_1 AS xa, YEARS_BIRTH AS xb FROM c
    UNION ALL SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_3' AS col_b, TARGET, EXT_SOURCE_2 AS xa, EXT_SOURCE_3 AS xb FROM c
    UNION ALL SELECT 'EXT_SOURCE_2' AS col_a, 'YEARS_BIRTH' AS col_b, TARGET, EXT_SOURCE_2 AS xa, YEARS_BIRTH AS xb FROM c
    UNION ALL SELECT 'EXT_SOURCE_3' AS col_a, 'YEARS_BIRTH' AS col_b, TARGET, EXT_SOURCE_3 AS xa, YEARS_BIRTH AS xb FROM c
),
p AS (
    SELECT col_a, col_b, TARGET, COUNT(*) AS n,
        STDDEV_SAMP(xa) * POWER(COUNT(*), -1e0 / 6) AS ha, STDDEV_SAMP(xb) * POWER(COUNT(*), -1e0 / 6) AS hb,
        MIN(xa) AS mna, MAX(xa) AS mxa, MIN(xb) AS mnb, MAX(xb) AS mxb
    FROM v GROUP BY col_a, col_b, TARGET
    HAVING COUNT(*) >= 2 AND STDDEV_SAMP(xa) > 0 AND STDDEV_SAMP(xb) > 0
),
g AS (
    SELECT p.*, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
        (mna - 3 * ha) + i * ((mxa - mna + 6 * ha) / 49) AS gx_a,
        (mnb - 3 * hb) + j * ((mxb - mnb + 6 * hb) / 49) AS gx_b
    FROM p, range(0, 50) ri(i), range(0, 50) rj(j)
)
SELECT g.col_a, g.col_b, CAST(g.TARGET AS INTEGER) AS TARGET, g.i, g.j, g.gx_a AS x_a, g.gx_b AS x_b,
    SUM(EXP(-0.5 * POWER((g.gx_a - v.xa) / g.ha, 2)) * EXP(-0.5 * POWER((g.gx_b - v.xb) / g.hb, 2))) / (g.n * g.ha * g.hb * 2 * PI()) AS density
FROM g JOIN v ON g.col_a = v.col_a AND g.col_b = v.col_b AND g.TARGET = v.TARGET
GROUP BY g.col_a, g.col_b, g.TARGET, g.i, g.j, g.gx_a, g.gx_b, g.n, g.ha, g.hb
