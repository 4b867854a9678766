-- Count and share of each accompanying-person value among training applicants.
SELECT NAME_TYPE_SUITE AS value, COUNT(*) AS count, 100e0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM application_train
WHERE NAME_TYPE_SUITE IS NOT NULL
GROUP BY NAME_TYPE_SUITE
