-- Applications with income above ten million among all training applicants and among defaulters.
SELECT 'all' AS cohort, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL > 10000000) AS outliers, MAX(AMT_INCOME_TOTAL) AS max_income FROM application_train
UNION ALL
SELECT 'defaulted', COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL > 10000000), MAX(AMT_INCOME_TOTAL) FROM application_train WHERE TARGET = 1
