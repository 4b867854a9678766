"""Per-applicant feature tables built from the lending history, and the wide
modelling table that joins them to the applications.

Each history table is rolled up to one row per key in a single ``groupBy``,
so the whole job is one lazy plan: a shuffle on ``SK_ID_BUREAU`` for the
monthly bureau statuses, then one on ``SK_ID_CURR`` per history table, and the
joins of the modelling table reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import (
    DAYS_PLACEHOLDER,
    indicator,
    qcol,
    row_product,
    row_stats,
    row_sum_skip_nulls,
    row_sum_strict,
    safe_divide,
    sentinel_to_null,
    string_columns,
    threshold_flag,
)
from lendscope.operators.aggregates import aggregate_by_key, aggregate_wide, indicator_aggregates, spec_columns
from lendscope.operators.relational import exclude_value
from lendscope.operators.encoding import (
    apply_codes,
    collect_vocabulary,
    first_appearance_codes,
    fit_vocabularies,
    fit_vocabulary,
)
from lendscope.sources.tables import input_state, output_path, read_csv, read_table, read_tables, shared_dir, store_table, write_csv

MMM = ("MIN", "MAX", "MEAN")

# Monthly bureau status codes, each rolled up as a share of the credit's months.
BUREAU_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")

# Fixed bureau indicator vocabularies: (column, value); spaces in a value become
# underscores in the column name.  Other spellings count as 0.
BUREAU_INDICATORS = (
    ("CREDIT_ACTIVE", "Active"),
    ("CREDIT_ACTIVE", "Closed"),
    ("CREDIT_ACTIVE", "Sold"),
    ("CREDIT_TYPE", "Consumer credit"),
    ("CREDIT_TYPE", "Credit card"),
    ("CREDIT_TYPE", "Car loan"),
    ("CREDIT_TYPE", "Mortgage"),
    ("CREDIT_TYPE", "Microloan"),
)

BUREAU_SPEC = (
    ("SK_ID_BUREAU", ("NUNIQUE",)),
    ("DAYS_CREDIT", MMM),
    ("CREDIT_DAY_OVERDUE", MMM + ("SUM",)),
    ("DAYS_CREDIT_ENDDATE", ("MIN", "MAX")),
    ("DAYS_ENDDATE_FACT", ("MIN", "MAX", "SUM")),
    ("AMT_CREDIT_MAX_OVERDUE", ("MAX", "MEAN")),
    ("CNT_CREDIT_PROLONG", MMM + ("SUM",)),
    ("AMT_CREDIT_SUM", ("MAX", "MEAN", "SUM")),
    ("AMT_CREDIT_SUM_DEBT", ("MAX", "MEAN", "SUM")),
    ("AMT_CREDIT_SUM_LIMIT", ("SUM",)),
    ("AMT_CREDIT_SUM_OVERDUE", ("MAX", "MEAN", "SUM")),
    ("DAYS_CREDIT_UPDATE", MMM + ("SUM",)),
    ("AMT_ANNUITY", ("MEAN",)),
    ("MONTHS_BALANCE_MIN", ("MEAN", "SUM")),
    ("MONTHS_BALANCE_MAX", ("MEAN", "SUM")),
    ("MONTHS_BALANCE_MEAN", ("MEAN", "VAR")),
    ("MONTHS_BALANCE_SIZE", ("MEAN", "SUM")),
    *[(f"STATUS_{s}", ("MEAN",)) for s in ("0", "1", "2", "3", "4", "5")],
    ("STATUS_12345", ("MEAN",)),
    ("STATUS_C", ("MEAN",)),
    ("STATUS_X", ("MEAN",)),
    *[(f"{c}_{v.replace(' ', '_')}", ("MEAN",)) for c, v in BUREAU_INDICATORS],
)
# Credit counts summed over credits are reported as DOUBLE.
BUREAU_CASTS = {"BUREAU_MONTHS_BALANCE_SIZE_SUM": "double"}

# Previous-application day columns that use the 365243 placeholder.
PREVIOUS_DAY_COLUMNS = (
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
)

PREVIOUS_SPEC = (
    ("SK_ID_PREV", ("NUNIQUE",)),
    ("AMT_ANNUITY", MMM),
    ("AMT_APPLICATION", MMM),
    ("AMT_CREDIT", MMM),
    ("AMT_GOODS_PRICE", MMM),
    ("HOUR_APPR_PROCESS_START", MMM),
    ("RATE_INTEREST_PRIMARY", MMM),
    ("RATE_INTEREST_PRIVILEGED", MMM),
    ("DAYS_DECISION", MMM),
    ("SELLERPLACE_AREA", MMM),
    ("DAYS_FIRST_DRAWING", MMM),
    ("DAYS_FIRST_DUE", MMM),
    ("DAYS_LAST_DUE_1ST_VERSION", MMM),
    ("DAYS_LAST_DUE", MMM),
    ("APPLICATION_CREDIT_DIFF", MMM),
    ("AMT_DOWN_PAYMENT", ("MAX", "MEAN")),
    ("RATE_DOWN_PAYMENT", ("MAX", "MEAN")),
    ("CNT_PAYMENT", ("MAX", "MEAN")),
    ("CREDIT_TO_ANNUITY_RATIO", ("MAX", "MEAN")),
    ("DAYS_TERMINATION", ("MAX",)),
    ("NFLAG_INSURED_ON_APPROVAL", ("MEAN", "SUM")),
    ("APPLICATION_CREDIT_RATIO", ("MIN", "MAX", "MEAN", "VAR")),
    ("DOWN_PAYMENT_TO_CREDIT", ("MEAN",)),
)

CREDIT_CARD_SPEC = (
    ("SK_ID_PREV", ("NUNIQUE",)),
    ("MONTHS_BALANCE", ("MIN",)),
    ("AMT_BALANCE", ("MAX",)),
    ("AMT_CREDIT_LIMIT_ACTUAL", ("MAX",)),
    ("AMT_DRAWINGS_ATM_CURRENT", ("MAX", "SUM")),
    ("AMT_DRAWINGS_CURRENT", ("MAX", "SUM")),
    ("AMT_DRAWINGS_POS_CURRENT", ("MAX", "SUM")),
    ("AMT_INST_MIN_REGULARITY", ("MAX", "MEAN")),
    ("AMT_PAYMENT_TOTAL_CURRENT", ("MAX", "MEAN", "SUM", "VAR")),
    ("AMT_TOTAL_RECEIVABLE", ("MAX", "MEAN")),
    ("CNT_DRAWINGS_ATM_CURRENT", ("MAX", "MEAN", "SUM")),
    ("CNT_DRAWINGS_CURRENT", ("MAX", "MEAN", "SUM")),
    ("CNT_DRAWINGS_POS_CURRENT", ("MEAN",)),
    ("SK_DPD", ("MAX", "MEAN", "SUM")),
    ("SK_DPD_DEF", ("MAX", "SUM")),
    ("LIMIT_USE", ("MAX", "MEAN")),
    ("PAYMENT_DIV_MIN", ("MIN", "MEAN")),
    ("LATE_PAYMENT", ("MAX", "SUM")),
)

POS_CASH_SPEC = (
    ("SK_ID_PREV", ("NUNIQUE",)),
    ("MONTHS_BALANCE", ("MIN", "MAX", "SIZE")),
    ("CNT_INSTALMENT", MMM + ("SIZE",)),
    ("CNT_INSTALMENT_FUTURE", MMM),
    ("SK_DPD", ("MAX", "MEAN", "SUM", "VAR")),
    ("SK_DPD_DEF", ("MAX", "MEAN", "SUM")),
)

INSTALLMENT_SPEC = (
    ("SK_ID_PREV", ("NUNIQUE",)),
    ("NUM_INSTALMENT_VERSION", MMM),
    ("NUM_INSTALMENT_NUMBER", MMM),
    ("AMT_INSTALMENT", MMM),
    ("AMT_PAYMENT", MMM),
    ("DAYS_INSTALMENT", MMM + ("VAR",)),
    ("DAYS_ENTRY_PAYMENT", MMM + ("VAR",)),
)


def bureau_balance_features(balance: DataFrame) -> DataFrame:
    """One row per bureau credit: share of months in each status and month
    statistics.  Months with a NULL or unknown status stay in the denominator."""
    shares = [F.avg(indicator(F.col("STATUS"), s).cast("double")).alias(f"STATUS_{s}") for s in BUREAU_STATUSES]
    months = [
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE_MEAN"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
    ]
    return aggregate_by_key(balance, "SK_ID_BUREAU", shares + months)


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """59 ``BUREAU_`` features per applicant.

    Balance features are attached to their credit first (credits without
    balances get NULLs, balances without a credit are ignored), so
    credit-level columns are averaged over credits, each counting once.
    """
    per_credit = bureau_balance_features(balance)
    credits = bureau.join(per_credit, "SK_ID_BUREAU", "left")
    credits = credits.withColumns(
        {
            "STATUS_12345": row_sum_strict([F.col(f"STATUS_{s}") for s in ("1", "2", "3", "4", "5")]),
            **{f"{c}_{v.replace(' ', '_')}": indicator(F.col(c), v) for c, v in BUREAU_INDICATORS},
        }
    )
    spec = [(column, funcs) for column, funcs in BUREAU_SPEC if column != "SK_ID_BUREAU"]
    return aggregate_wide(credits, "SK_ID_CURR", spec_columns(spec, "BUREAU_", BUREAU_CASTS), {"BUREAU_SK_ID_BUREAU_NUNIQUE": "SK_ID_BUREAU"})


def previous_rows(prev: DataFrame) -> DataFrame:
    """Earlier applications with placeholders removed and four ratios added."""
    cleaned = prev.withColumns({c: sentinel_to_null(F.col(c), DAYS_PLACEHOLDER) for c in PREVIOUS_DAY_COLUMNS})
    return cleaned.withColumns(
        {
            "APPLICATION_CREDIT_DIFF": F.col("AMT_APPLICATION") - F.col("AMT_CREDIT"),
            "APPLICATION_CREDIT_RATIO": safe_divide(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT")),
            "CREDIT_TO_ANNUITY_RATIO": safe_divide(F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")),
            "DOWN_PAYMENT_TO_CREDIT": safe_divide(F.col("AMT_DOWN_PAYMENT"), F.col("AMT_CREDIT")),
        }
    )


def _vocabulary(df: DataFrame, columns: Sequence[str], vocabulary: Mapping[str, Sequence[str]] | None):
    """The given vocabulary restricted to ``columns``, or one fitted from ``df``."""
    if vocabulary is not None:
        return {c: sorted(vocabulary.get(c, ())) for c in columns}
    return collect_vocabulary(fit_vocabulary(df, columns), columns)


def previous_application_features(prev: DataFrame, vocabulary: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``PREV_`` features per applicant plus the share of rows in each category
    of every string column.  Pass ``vocabulary`` to reuse a fitted one."""
    rows = previous_rows(prev)
    vocab = _vocabulary(rows, string_columns(prev), vocabulary)
    spec = [(column, funcs) for column, funcs in PREVIOUS_SPEC if column != "SK_ID_PREV"]
    columns = spec_columns(spec, "PREV_") + indicator_aggregates(vocab, "PREV_", ("MEAN",))
    return aggregate_wide(rows, "SK_ID_CURR", columns, {"PREV_SK_ID_PREV_NUNIQUE": "SK_ID_PREV"})


def credit_card_rows(cards: DataFrame) -> DataFrame:
    """Card months with the usage ratios, the late flag and the drawing-to-limit ratio added."""
    return cards.withColumns(
        {
            "LIMIT_USE": safe_divide(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL")),
            "PAYMENT_DIV_MIN": safe_divide(F.col("AMT_PAYMENT_CURRENT"), F.col("AMT_INST_MIN_REGULARITY")),
            "LATE_PAYMENT": threshold_flag(F.col("SK_DPD"), 0),
            "DRAWING_LIMIT_RATIO": safe_divide(F.col("AMT_DRAWINGS_ATM_CURRENT"), F.col("AMT_CREDIT_LIMIT_ACTUAL")),
        }
    )


def credit_card_features(cards: DataFrame, vocabulary: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``CREDIT_`` features per applicant from monthly card rows."""
    rows = credit_card_rows(cards)
    vocab = _vocabulary(rows, ["NAME_CONTRACT_STATUS"], vocabulary)
    columns = spec_columns(CREDIT_CARD_SPEC, "CREDIT_") + indicator_aggregates(vocab, "CREDIT_", ("MEAN",))
    return aggregate_by_key(rows, "SK_ID_CURR", columns)


def pos_cash_features(pos: DataFrame, vocabulary: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``PCB_`` features per applicant, with a share and a count per status."""
    vocab = _vocabulary(pos, ["NAME_CONTRACT_STATUS"], vocabulary)
    columns = spec_columns(POS_CASH_SPEC, "PCB_") + indicator_aggregates(vocab, "PCB_", ("MEAN", "SUM"))
    return aggregate_by_key(pos, "SK_ID_CURR", columns)


def installment_features(payments: DataFrame) -> DataFrame:
    """21 ``IP_`` features per applicant from repayment rows."""
    return aggregate_by_key(payments, "SK_ID_CURR", spec_columns(INSTALLMENT_SPEC, "IP_"))


# Application ratios: name -> (numerator, denominator).  Some names read
# inversely to their formula; the formulas are the ones the models were built on.
APPLICATION_RATIOS = {
    "CREDIT_TO_ANNUITY": ("AMT_CREDIT", "AMT_ANNUITY"),
    "CREDIT_TO_GOODS": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
    "ANNUITY_TO_INCOME": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_TO_INCOME": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "EMPLOYED_TO_INCOME": ("AMT_INCOME_TOTAL", "DAYS_EMPLOYED"),
    "BIRTH_TO_INCOME": ("AMT_INCOME_TOTAL", "DAYS_BIRTH"),
    "EMPLOYED_TO_BIRTH": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
    "CAR_TO_BIRTH": ("OWN_CAR_AGE", "DAYS_BIRTH"),
    "CAR_TO_EMPLOYED": ("OWN_CAR_AGE", "DAYS_EMPLOYED"),
    "PHONE_TO_BIRTH": ("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH"),
}

EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training then scoring applications in one table; TARGET is NULL for
    scoring rows and ``is_test`` tells them apart."""
    return train.withColumn("is_test", F.lit(False)).unionByName(
        test.withColumn("is_test", F.lit(True)), allowMissingColumns=True
    )


def cleaned_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stacked applications without gender 'XNA' rows (NULL is kept)."""
    return exclude_value(stack_applications(train, test), "CODE_GENDER", "XNA")


def application_codes(apps: DataFrame) -> DataFrame:
    """Codes of every string value in order of first appearance: training rows
    before scoring rows, each by ascending ``SK_ID_CURR``."""
    return first_appearance_codes(apps, string_columns(apps), [F.col("is_test")], "SK_ID_CURR")


def enriched_applications(apps: DataFrame) -> DataFrame:
    """Applications with the employment placeholder removed and 16 derived features."""
    apps = apps.withColumn("DAYS_EMPLOYED", sentinel_to_null(F.col("DAYS_EMPLOYED")))
    docs = [c for c in apps.columns if "FLAG_DOC" in c]
    ext = [F.col(c) for c in EXT_SOURCES]
    stats = row_stats(ext)
    derived = {
        "DOCUMENT_COUNT": row_sum_skip_nulls([F.col(c) for c in docs]),
        "EXT_SOURCES_PROD": row_product(ext),
        **{f"EXT_SOURCES_{k}": v for k, v in stats.items()},
        **{name: safe_divide(F.col(a), F.col(b)) for name, (a, b) in APPLICATION_RATIOS.items()},
    }
    return apps.withColumns(derived)


def application_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Cleaned, enriched and integer-encoded applications, one row each.

    Gender 'XNA' rows are dropped, and string columns become codes in order of first
    appearance (NULL is -1).
    """
    apps = cleaned_applications(train, test)
    encoded = apply_codes(enriched_applications(apps), application_codes(apps), string_columns(apps), missing_code=-1)
    return encoded.drop("is_test")


def history_vocabularies(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, list]]:
    """The categories of each history table that become feature columns."""
    prev = tables["previous_application"]
    columns = {"previous_application": string_columns(prev), "credit_card_balance": ["NAME_CONTRACT_STATUS"], "pos_cash_balance": ["NAME_CONTRACT_STATUS"]}
    return fit_vocabularies({name: (tables[name], own) for name, own in columns.items()})


def join_histories(applications: DataFrame, tables: Mapping[str, DataFrame], vocabularies: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Applications left-joined to the features of their five kinds of history.

    The features of a history travel through the joins as one value, not column by column."""
    names = applications.columns
    features = []
    for i, side in enumerate((
        bureau_features(tables["bureau"], tables["bureau_balance"]),
        previous_application_features(tables["previous_application"], vocabularies["previous_application"]),
        installment_features(tables["installments_payments"]),
        credit_card_features(tables["credit_card_balance"], vocabularies["credit_card_balance"]),
        pos_cash_features(tables["pos_cash_balance"], vocabularies["pos_cash_balance"]),
    )):
        own = [c for c in side.columns if c != "SK_ID_CURR"]
        features += [F.col(f"_history{i}").getField(c).alias(c) for c in own]
        packed = side.select("SK_ID_CURR", F.struct(*[qcol(c) for c in own]).alias(f"_history{i}"))
        applications = applications.join(packed, "SK_ID_CURR", "left")
    return applications.select(*[qcol(c) for c in names], *features)


def model_matrix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Applications left-joined to the bureau, previous-application,
    repayment, card and point-of-sale features, one row per application."""
    applications = application_features(tables["application_train"], tables["application_test"])
    return join_histories(applications, tables, history_vocabularies(tables))


def one_hot_with_null(df: DataFrame, vocabulary: Sequence[tuple[str, str]], missing: Sequence[str]) -> DataFrame:
    """``df`` with a 0/1 indicator for each (column, value) of the vocabulary, and one named
    ``<column>_nan`` for each column of ``missing``, there even if nothing is missing."""
    known = {f"{c}_{v.replace(' ', '_')}": indicator(F.col(c), v) for c, v in vocabulary}
    return df.withColumns({**known, **{f"{c}_nan": F.col(c).isNull().cast("int") for c in missing}})


def enriched_bureau_credits(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Every bureau credit with category indicators and its monthly history summed up.

    Credits without monthly balances have NULLs there; balances of unknown credits are
    left out."""
    credits = one_hot_with_null(bureau, BUREAU_INDICATORS, ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"))
    joined = credits.join(bureau_balance_features(balance), "SK_ID_BUREAU", "left").select(
        *credits.columns, *[f"STATUS_{s}" for s in BUREAU_STATUSES], *[f"MONTHS_BALANCE_{f}" for f in ("MIN", "MAX", "MEAN", "SIZE")]
    )
    return joined.withColumn("STATUS_12345", row_sum_strict([F.col(f"STATUS_{s}") for s in ("1", "2", "3", "4", "5")]))


# Jobs: each reads the raw tables under ``source_dir``, stores its result
# under the shared folder and returns the stored table.


def run_bureau_balance_features(spark, source_dir: str) -> DataFrame:
    """Per-credit status shares and month statistics, stored for the bureau job."""
    balance = read_table(spark, source_dir, "bureau_balance")
    return store_table(spark, bureau_balance_features(balance), "bureau_balance_features")


def run_bureau_features(spark, source_dir: str) -> DataFrame:
    """Per-applicant bureau features (59 columns), stored."""
    t = read_tables(spark, source_dir, ("bureau", "bureau_balance"))
    return store_table(spark, bureau_features(t["bureau"], t["bureau_balance"]), "bureau_features")


def run_previous_application_features(spark, source_dir: str) -> DataFrame:
    """Per-applicant features of earlier applications, with one share per category, stored."""
    prev = read_table(spark, source_dir, "previous_application")
    return store_table(spark, previous_application_features(prev), "previous_application_features")


def run_credit_card_features(spark, source_dir: str) -> DataFrame:
    """Per-applicant card features with one share per contract status, stored."""
    cards = read_table(spark, source_dir, "credit_card_balance")
    return store_table(spark, credit_card_features(cards), "credit_card_features")


def run_pos_cash_features(spark, source_dir: str) -> DataFrame:
    """Per-applicant point-of-sale features with a share and a count per status, stored."""
    pos = read_table(spark, source_dir, "pos_cash_balance")
    return store_table(spark, pos_cash_features(pos), "pos_cash_features")


def run_installment_features(spark, source_dir: str) -> DataFrame:
    """Per-applicant repayment features (21 columns), stored."""
    payments = read_table(spark, source_dir, "installments_payments")
    return store_table(spark, installment_features(payments), "installment_features")


def run_enriched_bureau_credits(spark, source_dir: str) -> DataFrame:
    """One row per bureau credit with indicators and monthly history, stored."""
    t = read_tables(spark, source_dir, ("bureau", "bureau_balance"))
    return store_table(spark, enriched_bureau_credits(t["bureau"], t["bureau_balance"]), "enriched_bureau_credits")


def run_application_features(spark, source_dir: str) -> DataFrame:
    """Cleaned, enriched and integer-encoded applications, stored."""
    t = read_tables(spark, source_dir, ("application_train", "application_test"))
    return store_table(spark, application_features(t["application_train"], t["application_test"]), "application_features")


# Where the modelling table of each input was stored in this session.
_MATRICES: dict[tuple, DataFrame] = {}


def stored_model_matrix(spark, source_dir: str) -> DataFrame:
    """The modelling table for jobs that read it: built and stored once per session, and
    again when the input files change."""
    key = (shared_dir(spark), input_state(spark, source_dir))
    if key not in _MATRICES:
        _MATRICES[key] = store_table(spark, model_matrix(read_tables(spark, source_dir)), "model_matrix")
    return _MATRICES[key]


def run_model_matrix(spark, source_dir: str) -> DataFrame:
    """The wide modelling table, one row per application, stored."""
    return stored_model_matrix(spark, source_dir)


def run_bureau_features_csv_round_trip(spark, source_dir: str) -> DataFrame:
    """Per-applicant bureau features written as CSV with a header and read
    back with the table's own schema (NULL stays NULL, names keep their case)."""
    t = read_tables(spark, source_dir, ("bureau", "bureau_balance"))
    feats = bureau_features(t["bureau"], t["bureau_balance"])
    path = output_path(spark, "bureau_features_csv")
    write_csv(feats, path)
    return read_csv(spark, path, feats.schema)
