-- Histogram of applicant age in years (DAYS_BIRTH / -365) with 25 equal-width bins.
WITH a AS (SELECT DAYS_BIRTH / -365e0 AS v FROM application_train WHERE DAYS_BIRTH IS NOT NULL),
r AS (
    SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
        CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM a
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 26) t(b)),
counted AS (
    SELECT CAST(LEAST(FLOOR((a.v - r.lo) / ((r.hi - r.lo) / 25)) + 1, 25) AS INTEGER) AS bin, COUNT(*) AS c
    FROM a, r GROUP BY 1
)
SELECT bins.bin,
    r.lo + (bins.bin - 1) * ((r.hi - r.lo) / 25) AS lo,
    CASE WHEN bins.bin = 25 THEN r.hi ELSE r.lo + bins.bin * ((r.hi - r.lo) / 25) END AS hi,
    COALESCE(counted.c, 0) AS count
FROM bins CROSS JOIN r LEFT JOIN counted ON bins.bin = counted.bin
