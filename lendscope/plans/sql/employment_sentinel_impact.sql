-- Default percentage and count with and without the 365243 employment placeholder.
WITH flags AS (SELECT * FROM (VALUES (TRUE), (FALSE)) v(is_placeholder)),
g AS (
    SELECT COALESCE(DAYS_EMPLOYED = 365243, FALSE) AS is_placeholder, COUNT(*) AS applicants,
        COUNT(*) FILTER (WHERE TARGET = 1) AS defaulters
    FROM application_train GROUP BY 1
)
SELECT f.is_placeholder, COALESCE(g.applicants, 0) AS applicants,
    CASE WHEN g.applicants > 0 THEN 100e0 * g.defaulters / g.applicants END AS default_percent
FROM flags f LEFT JOIN g ON f.is_placeholder = g.is_placeholder
