-- Default rate and mean age per right-closed five-year bracket from 20 to 70; empty brackets kept.
WITH a AS (SELECT ABS(DAYS_BIRTH) / 365e0 AS y, TARGET FROM application_train),
bins AS (SELECT CAST(b AS INTEGER) AS bin, 15e0 + 5 * b AS lo, 20e0 + 5 * b AS hi FROM range(1, 11) t(b)),
g AS (
    SELECT bins.bin, COUNT(a.y) AS applicants, AVG(a.TARGET) AS default_rate, AVG(a.y) AS mean_years
    FROM bins LEFT JOIN a ON a.y > bins.lo AND a.y <= bins.hi GROUP BY bins.bin
)
SELECT bins.bin, bins.lo, bins.hi, g.applicants, g.default_rate, g.mean_years
FROM bins JOIN g ON bins.bin = g.bin
