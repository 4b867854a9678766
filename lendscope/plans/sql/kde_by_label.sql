-- Gaussian density curves per label of the external scores and age in years: bandwidth s n^(-1/5), 100 points from min - 3h to max + 3h.
WITH v AS (
    SELECT 'EXT_SOURCE_1' AS column_name, TARGET, EXT_SOURCE_1 AS x FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_2', TARGET, EXT_SOURCE_2 FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_3', TARGET, EXT_SOURCE_3 FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL
    UNION ALL SELECT 'YEARS_BIRTH', TARGET, ABS(DAYS_BIRTH) / 365e0 FROM application_train WHERE DAYS_BIRTH IS NOT NULL AND TARGET IS NOT NULL
),
p AS (
    SELECT column_name, TARGET, COUNT(*) AS n, STDDEV_SAMP(x) * POWER(COUNT(*), -0.2) AS h, MIN(x) AS mn, MAX(x) AS mx
    FROM v GROUP BY column_name, TARGET HAVING COUNT(*) >= 2 AND STDDEV_SAMP(x) > 0
),
g AS (
    SELECT column_name, TARGET, n, h, CAST(pt AS INTEGER) AS point, (mn - 3 * h) + pt * ((mx - mn + 6 * h) / 99) AS gx
    FROM p, range(0, 100) r(pt)
)
SELECT g.column_name, CAST(g.TARGET AS INTEGER) AS TARGET, g.point, g.gx AS x,
    SUM(EXP(-0.5 * POWER((g.gx - v.x) / g.h, 2))) / (g.n * g.h * SQRT(2 * PI())) AS density
FROM g JOIN v ON g.column_name = v.column_name AND g.TARGET = v.TARGET
GROUP BY g.column_name, g.TARGET, g.point, g.gx, g.n, g.h
