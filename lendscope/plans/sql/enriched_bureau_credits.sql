-- Bureau credits with category indicators, flags of missing categories and the sums of their monthly balances.
WITH per_credit AS (
    SELECT SK_ID_BUREAU,
        AVG(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0 END) AS STATUS_0, AVG(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0 END) AS STATUS_1,
        AVG(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0 END) AS STATUS_2, AVG(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0 END) AS STATUS_3,
        AVG(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0 END) AS STATUS_4, AVG(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0 END) AS STATUS_5,
        AVG(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0 END) AS STATUS_C, AVG(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0 END) AS STATUS_X,
        MIN(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
        AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN, COUNT(*) AS MONTHS_BALANCE_SIZE
    FROM bureau_balance
    GROUP BY SK_ID_BUREAU
)
SELECT b.*,
    COALESCE(CREDIT_ACTIVE = 'Active', FALSE)::INT AS CREDIT_ACTIVE_Active,
    COALESCE(CREDIT_ACTIVE = 'Closed', FALSE)::INT AS CREDIT_ACTIVE_Closed,
    COALESCE(CREDIT_ACTIVE = 'Sold', FALSE)::INT AS CREDIT_ACTIVE_Sold,
    COALESCE(CREDIT_TYPE = 'Consumer credit', FALSE)::INT AS CREDIT_TYPE_Consumer_credit,
    COALESCE(CREDIT_TYPE = 'Credit card', FALSE)::INT AS CREDIT_TYPE_Credit_card,
    COALESCE(CREDIT_TYPE = 'Car loan', FALSE)::INT AS CREDIT_TYPE_Car_loan,
    COALESCE(CREDIT_TYPE = 'Mortgage', FALSE)::INT AS CREDIT_TYPE_Mortgage,
    COALESCE(CREDIT_TYPE = 'Microloan', FALSE)::INT AS CREDIT_TYPE_Microloan,
    (CREDIT_ACTIVE IS NULL)::INT AS CREDIT_ACTIVE_nan,
    (CREDIT_CURRENCY IS NULL)::INT AS CREDIT_CURRENCY_nan,
    (CREDIT_TYPE IS NULL)::INT AS CREDIT_TYPE_nan,
    p.* EXCLUDE (SK_ID_BUREAU),
    STATUS_1 + STATUS_2 + STATUS_3 + STATUS_4 + STATUS_5 AS STATUS_12345
FROM bureau b LEFT JOIN per_credit p ON b.SK_ID_BUREAU = p.SK_ID_BUREAU
