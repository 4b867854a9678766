-- Unit-area histograms with Freedman-Diaconis bins (at most 50) for seven columns, all applicants and defaulters.
WITH v AS (
    SELECT 'all' AS cohort, 'AMT_INCOME_TOTAL' AS column_name, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM application_train WHERE AMT_INCOME_TOTAL IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'AMT_CREDIT' AS column_name, CAST(AMT_CREDIT AS DOUBLE) AS v FROM application_train WHERE AMT_CREDIT IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'AMT_ANNUITY' AS column_name, CAST(AMT_ANNUITY AS DOUBLE) AS v FROM application_train WHERE AMT_ANNUITY IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'AMT_GOODS_PRICE' AS column_name, CAST(AMT_GOODS_PRICE AS DOUBLE) AS v FROM application_train WHERE AMT_GOODS_PRICE IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'REGION_POPULATION_RELATIVE' AS column_name, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS v FROM application_train WHERE REGION_POPULATION_RELATIVE IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'DAYS_BIRTH' AS column_name, CAST(DAYS_BIRTH AS DOUBLE) AS v FROM application_train WHERE DAYS_BIRTH IS NOT NULL
    UNION ALL SELECT 'all' AS cohort, 'DAYS_EMPLOYED' AS column_name, CAST(DAYS_EMPLOYED AS DOUBLE) AS v FROM application_train WHERE DAYS_EMPLOYED IS NOT NULL
    UNION ALL SELECT 'defaulted', 'AMT_INCOME_TOTAL', CAST(AMT_INCOME_TOTAL AS DOUBLE) FROM application_train WHERE AMT_INCOME_TOTAL IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'AMT_CREDIT', CAST(AMT_CREDIT AS DOUBLE) FROM application_train WHERE AMT_CREDIT IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'AMT_ANNUITY', CAST(AMT_ANNUITY AS DOUBLE) FROM application_train WHERE AMT_ANNUITY IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'AMT_GOODS_PRICE', CAST(AMT_GOODS_PRICE AS DOUBLE) FROM application_train WHERE AMT_GOODS_PRICE IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'REGION_POPULATION_RELATIVE', CAST(REGION_POPULATION_RELATIVE AS DOUBLE) FROM application_train WHERE REGION_POPULATION_RELATIVE IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'DAYS_BIRTH', CAST(DAYS_BIRTH AS DOUBLE) FROM application_train WHERE DAYS_BIRTH IS NOT NULL AND TARGET = 1
    UNION ALL SELECT 'defaulted', 'DAYS_EMPLOYED', CAST(DAYS_EMPLOYED AS DOUBLE) FROM application_train WHERE DAYS_EMPLOYED IS NOT NULL AND TARGET = 1
),
s AS (
    SELECT cohort, column_name, COUNT(*) AS n, MIN(v) AS mn, MAX(v) AS mx,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM v GROUP BY cohort, column_name
),
k AS (
    SELECT cohort, column_name, n,
        CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
        CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
        CAST(GREATEST(1, CASE WHEN iqr > 0 AND mx > mn
            THEN LEAST(50, CEIL((mx - mn) / (2 * iqr * POWER(n, -1e0 / 3))))
            ELSE LEAST(50, CEIL(SQRT(n))) END) AS INTEGER) AS bins
    FROM s
),
counted AS (
    SELECT v.cohort, v.column_name, CAST(LEAST(FLOOR((v.v - k.lo) / ((k.hi - k.lo) / k.bins)) + 1, k.bins) AS INTEGER) AS bin, COUNT(*) AS c
    FROM v JOIN k ON v.cohort = k.cohort AND v.column_name = k.column_name GROUP BY 1, 2, 3
),
grid AS (
    SELECT k.*, CAST(b AS INTEGER) AS bin FROM k, range(1, 51) r(b) WHERE b <= k.bins
),
binned AS (
    SELECT grid.cohort, grid.column_name, grid.bin, grid.n,
        grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / grid.bins) AS blo,
        CASE WHEN grid.bin = grid.bins THEN grid.hi ELSE grid.lo + grid.bin * ((grid.hi - grid.lo) / grid.bins) END AS bhi,
        COALESCE(counted.c, 0) AS count
    FROM grid LEFT JOIN counted ON grid.cohort = counted.cohort AND grid.column_name = counted.column_name AND grid.bin = counted.bin
)
SELECT cohort, column_name, bin, blo AS lo, bhi AS hi, count, count / (n * (bhi - blo)) AS density
FROM binned
