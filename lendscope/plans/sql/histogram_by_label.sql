-- Histograms of three affordability ratios on edges shared by both labels (20 equal-width bins), counts per label.
WITH r AS (
    SELECT TARGET, 'LOAN_INCOME_RATIO' AS column_name, AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS v FROM application_train
    UNION ALL SELECT TARGET, 'ANNUITY_INCOME_RATIO', AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) FROM application_train
    UNION ALL SELECT TARGET, 'ANNUITY LENGTH', AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) FROM application_train
),
p AS (SELECT * FROM r WHERE v IS NOT NULL),
e AS (
    SELECT column_name,
        CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
        CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
    FROM p GROUP BY column_name
),
counted AS (
    SELECT p.column_name, CAST(LEAST(FLOOR((p.v - e.lo) / ((e.hi - e.lo) / 20)) + 1, 20) AS INTEGER) AS bin, p.TARGET, COUNT(*) AS c
    FROM p JOIN e ON p.column_name = e.column_name GROUP BY 1, 2, 3
),
grid AS (
    SELECT e.column_name, CAST(b AS INTEGER) AS bin, CAST(t AS INTEGER) AS TARGET, e.lo AS elo, e.hi AS ehi
    FROM e, range(1, 21) rb(b), (VALUES (0), (1)) lt(t)
)
SELECT grid.column_name, grid.bin, grid.TARGET,
    grid.elo + (grid.bin - 1) * ((grid.ehi - grid.elo) / 20) AS lo,
    CASE WHEN grid.bin = 20 THEN grid.ehi ELSE grid.elo + grid.bin * ((grid.ehi - grid.elo) / 20) END AS hi,
    COALESCE(counted.c, 0) AS count
FROM grid LEFT JOIN counted ON grid.column_name = counted.column_name AND grid.bin = counted.bin AND grid.TARGET = counted.TARGET
