-- Complete rows of the label, external scores and age among the first 100,001 training applicants by id.
SELECT SK_ID_CURR, TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, ABS(DAYS_BIRTH) / 365e0 AS YEARS_BIRTH
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY SK_ID_CURR) - 1 AS pos FROM application_train) t
WHERE pos <= 100000 AND TARGET IS NOT NULL AND EXT_SOURCE_1 IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL
    AND EXT_SOURCE_3 IS NOT NULL AND DAYS_BIRTH IS NOT NULL
