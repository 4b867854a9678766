-- Summary statistics of the four main amounts for all training applicants and for defaulters.
WITH c AS (
    SELECT 'all' AS cohort, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE FROM application_train
    UNION ALL
    SELECT 'defaulted', AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE FROM application_train WHERE TARGET = 1
),
long AS (UNPIVOT c ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE INTO NAME column_name VALUE value)
SELECT cohort, column_name, COUNT(*) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM long
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY cohort, column_name
