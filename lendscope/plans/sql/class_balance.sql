-- Label counts and shares overall and within two contact segments.
WITH s AS (
    SELECT 'all' AS segment, TARGET FROM application_train
    UNION ALL SELECT 'FLAG_PHONE=1', TARGET FROM application_train WHERE FLAG_PHONE = 1
    UNION ALL SELECT 'FLAG_EMAIL=0', TARGET FROM application_train WHERE FLAG_EMAIL = 0
)
SELECT segment, TARGET, COUNT(*) AS count, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY segment) AS share
FROM s
GROUP BY segment, TARGET
