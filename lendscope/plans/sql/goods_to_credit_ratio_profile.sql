-- Summary of goods price over credit (gaps filled with 0 and 1) for all training applicants and for defaulters.
WITH r AS (
    SELECT TARGET, COALESCE(AMT_GOODS_PRICE, 0e0) / NULLIF(COALESCE(AMT_CREDIT, 1e0), 0) AS v FROM application_train
),
c AS (SELECT 'all' AS cohort, v FROM r UNION ALL SELECT 'defaulted', v FROM r WHERE TARGET = 1)
SELECT cohort, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max
FROM c
WHERE v IS NOT NULL
GROUP BY cohort
