-- AUC of each external score as a predictor where a lower score means higher risk; ties count one half.
WITH s AS (
    SELECT 'EXT_SOURCE_1' AS column_name, -EXT_SOURCE_1 AS score, TARGET AS y FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, -EXT_SOURCE_2 AS score, TARGET AS y FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL
    UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, -EXT_SOURCE_3 AS score, TARGET AS y FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL
),
g AS (SELECT column_name, score, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg FROM s GROUP BY column_name, score),
c AS (
    SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY column_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM g
)
SELECT column_name, CAST(SUM(pos + neg) AS BIGINT) AS n, CAST(SUM(pos) AS BIGINT) AS positives,
    CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN CAST(SUM(pos * below + 0.5 * pos * neg) AS DOUBLE) / (SUM(pos) * SUM(neg)) END AS auc
FROM c
GROUP BY column_name
