"""Declared schemas of the eight raw lending tables.

Every table is read with one of these schemas instead of inferring types, so a
job sees the same names and types whatever file format or writer produced the
input.  Names keep the upper case of the source files.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

# SQL type names used in the declarations below.
_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "STRING": StringType(), "BOOLEAN": BooleanType()}

# Column names and SQL types of each raw table, in file order.
APPLICATION_TRAIN_DDL = """
SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING,
FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE,
AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING,
NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING,
NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH INT,
DAYS_EMPLOYED INT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH INT, OWN_CAR_AGE DOUBLE,
FLAG_MOBIL INT, FLAG_EMP_PHONE INT, FLAG_WORK_PHONE INT, FLAG_CONT_MOBILE INT,
FLAG_PHONE INT, FLAG_EMAIL INT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE,
REGION_RATING_CLIENT INT, REGION_RATING_CLIENT_W_CITY INT,
WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT,
REG_REGION_NOT_LIVE_REGION INT, REG_REGION_NOT_WORK_REGION INT,
LIVE_REGION_NOT_WORK_REGION INT, REG_CITY_NOT_LIVE_CITY INT, REG_CITY_NOT_WORK_CITY INT,
LIVE_CITY_NOT_WORK_CITY INT, ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE,
EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, APARTMENTS_AVG DOUBLE, YEARS_BUILD_AVG DOUBLE,
TOTALAREA_MODE DOUBLE, EMERGENCYSTATE_MODE STRING, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE,
DEF_30_CNT_SOCIAL_CIRCLE DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_2 INT,
FLAG_DOCUMENT_3 INT, FLAG_DOCUMENT_4 INT, FLAG_DOCUMENT_5 INT, FLAG_DOCUMENT_6 INT,
FLAG_DOCUMENT_7 INT, FLAG_DOCUMENT_8 INT, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE
"""

BUREAU_DDL = """
SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING,
DAYS_CREDIT INT, CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE DOUBLE,
DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG INT,
AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE,
AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE INT,
AMT_ANNUITY DOUBLE
"""

BUREAU_BALANCE_DDL = "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING"

PREVIOUS_APPLICATION_DDL = """
SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE,
AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE,
WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT,
FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY INT, RATE_DOWN_PAYMENT DOUBLE,
RATE_INTEREST_PRIMARY DOUBLE, RATE_INTEREST_PRIVILEGED DOUBLE,
NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION INT,
NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_CLIENT_TYPE STRING,
NAME_GOODS_CATEGORY STRING, CHANNEL_TYPE STRING, SELLERPLACE_AREA INT,
NAME_SELLER_INDUSTRY STRING, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING,
DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE_1ST_VERSION DOUBLE,
DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE
"""

CREDIT_CARD_BALANCE_DDL = """
SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE,
AMT_CREDIT_LIMIT_ACTUAL INT, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE,
AMT_DRAWINGS_OTHER_CURRENT DOUBLE, AMT_DRAWINGS_POS_CURRENT DOUBLE,
AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE,
AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_RECEIVABLE_PRINCIPAL DOUBLE,
AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT INT,
CNT_DRAWINGS_OTHER_CURRENT DOUBLE, CNT_DRAWINGS_POS_CURRENT DOUBLE,
CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT
"""

POS_CASH_BALANCE_DDL = """
SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE,
CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT
"""

INSTALLMENTS_PAYMENTS_DDL = """
SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE,
NUM_INSTALMENT_NUMBER INT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE,
AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE
"""


def _test_ddl() -> str:
    """The scoring applications carry every training column except the label."""
    return APPLICATION_TRAIN_DDL.replace(" TARGET INT,", "")


TABLE_DDL: dict[str, str] = {
    "application_train": APPLICATION_TRAIN_DDL,
    "application_test": _test_ddl(),
    "bureau": BUREAU_DDL,
    "bureau_balance": BUREAU_BALANCE_DDL,
    "previous_application": PREVIOUS_APPLICATION_DDL,
    "credit_card_balance": CREDIT_CARD_BALANCE_DDL,
    "pos_cash_balance": POS_CASH_BALANCE_DDL,
    "installments_payments": INSTALLMENTS_PAYMENTS_DDL,
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

HISTORY_TABLES: tuple[str, ...] = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "credit_card_balance",
    "pos_cash_balance",
    "installments_payments",
)


def table_schema(name: str) -> StructType:
    """Declared schema of one raw table (every column nullable)."""
    fields = []
    for item in TABLE_DDL[name].split(","):
        column, sql_type = item.split()
        fields.append(StructField(column, _TYPES[sql_type], True))
    return StructType(fields)
