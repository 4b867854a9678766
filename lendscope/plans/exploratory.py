"""An alternative, exploratory applicant table and the per-applicant pieces
it is made of: means, modes, recency-weighted means, latest statuses and
history row counts, joined to the training applications with name suffixes.

Every piece is one ``groupBy`` on the applicant key; identifiers are never
averaged, and the latest bureau status is reached through the real bureau
credit id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import numeric_columns, qcol, safe_divide, string_columns
from lendscope.operators.aggregates import (
    aggregate_by_key,
    latest_columns,
    mean_columns,
    recency_weighted_columns,
    row_counts,
)
from lendscope.operators.encoding import apply_codes, sorted_codes
from lendscope.operators.relational import join_pieces
from lendscope.sources.tables import read_table, read_tables, store_table

IDS = ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")

# Point-of-sale columns whose recency-weighted means are kept.
POS_WEIGHTED_COLUMNS = ("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF")

# Order in which columns are listed, and compared when rows of one month compete.
LATEST_CARD_COLUMNS = (
    "SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
    "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_POS_CURRENT", "AMT_INST_MIN_REGULARITY",
    "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT", "AMT_RECEIVABLE_PRINCIPAL", "AMT_TOTAL_RECEIVABLE",
    "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT", "CNT_DRAWINGS_POS_CURRENT",
    "CNT_INSTALMENT_MATURE_CUM", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF",
)
LATEST_POS_COLUMNS = (
    "SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF",
)

# History tables counted per applicant, with the suffix of each count column.
HISTORY_COUNTS = {
    "bureau": "SK_ID_CURR_CNT_BUREAU",
    "credit_card_balance": "SK_ID_CURR_CNT_CRED_CARD",
    "pos_cash_balance": "SK_ID_CURR_CNT_POS_CASH",
    "installments_payments": "SK_ID_CURR_CNT_INSTALL",
}


def loan_count_and_total() -> list[Column]:
    return [F.count(F.lit(1)).alias("PREV_APP_COUNT"), F.coalesce(F.sum("AMT_CREDIT"), F.lit(0.0)).alias("TOTAL_PREV_LOAN_AMT")]


def previous_loan_count_and_total(prev: DataFrame) -> DataFrame:
    """Number of earlier applications and their summed credit per applicant."""
    return aggregate_by_key(prev, "SK_ID_CURR", loan_count_and_total())


def numeric_means(df: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Mean of every non-string, non-id column per applicant."""
    return aggregate_by_key(df, key, mean_columns(numeric_columns(df, exclude=IDS)))


def mode_columns(columns: Sequence[str]) -> list[Column]:
    """Most frequent text of each column, NULL counting as the text 'NULL'; ties go to the
    smallest.

    ``mode`` keeps a small count map per group and is combined on the map side."""
    return [F.mode(F.coalesce(qcol(c), F.lit("NULL")), deterministic=True).alias(c) for c in columns]


def coded_modes(modes: DataFrame, df: DataFrame) -> DataFrame:
    """``modes`` with each string column of ``df`` replaced by its sorted code, as text.

    Codes follow the order of the texts, so it makes no difference to ties that only the
    modes are coded, which are far fewer than the rows of ``df``."""
    strings = string_columns(df)
    coded = apply_codes(modes, sorted_codes(df, strings, null_text="NULL"), strings, missing_code=None)
    return coded.withColumns({c: qcol(c).cast("string") for c in strings})


def category_modes(df: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Most frequent sorted code of each string column per key."""
    return coded_modes(aggregate_by_key(df, key, mode_columns(string_columns(df))), df)


def weighted_means(df: DataFrame, columns: Sequence[str] | None = None, key: str = "SK_ID_CURR") -> DataFrame:
    """Recency-weighted mean of the given (default: every numeric, non-id) columns per key."""
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=IDS)
    return aggregate_by_key(df, key, recency_weighted_columns(cols))


def latest_status(df: DataFrame, key: str = "SK_ID_CURR", month: str = "MONTHS_BALANCE") -> DataFrame:
    """String columns of each key's most recent month."""
    return aggregate_by_key(df, key, latest_columns(month, string_columns(df)))


def history_latest_rows(cards: DataFrame, pos: DataFrame, key: str = "SK_ID_CURR", month: str = "MONTHS_BALANCE") -> DataFrame:
    """Each applicant's latest card row and latest point-of-sale row, whole, side by side.

    Among rows of the latest month the smallest wins, compared by contract status first and
    then by the other columns in order, missing values last."""
    status = "NAME_CONTRACT_STATUS"

    def latest(df: DataFrame, prefix: str) -> DataFrame:
        columns = [status, *[c for c in df.columns if c not in (key, status)]]
        row = aggregate_by_key(df, key, latest_columns(month, columns))
        return row.select(key, *[qcol(c).alias(prefix + c) for c in df.columns if c != key])

    return latest(cards, "CREDIT_").join(latest(pos, "PCB_"), key, "full")


def latest_bureau_status(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Latest monthly status per applicant across the applicant's credits.

    Balances are first reduced to one row per credit (its latest month and
    smallest status there), so the join to ``bureau`` moves one row per credit
    instead of one per month.
    """
    latest = F.struct(
        (-F.col("MONTHS_BALANCE")).alias("m"),
        F.col("STATUS").isNull().alias("n"),
        F.col("STATUS").alias("s"),
    )
    per_credit = aggregate_by_key(balance, "SK_ID_BUREAU", [F.min(latest).alias("latest")])
    credits = bureau.select("SK_ID_CURR", "SK_ID_BUREAU").where(F.col("SK_ID_BUREAU").isNotNull())
    joined = credits.join(per_credit, "SK_ID_BUREAU", "inner")
    per_applicant = aggregate_by_key(joined, "SK_ID_CURR", [F.min("latest").alias("latest")])
    return per_applicant.select(
        "SK_ID_CURR",
        (-F.col("latest.m")).cast("int").alias("MONTHS_BALANCE"),
        F.col("latest.s").alias("STATUS"),
    )


def applicant_history_counts(train: DataFrame, history: dict[str, DataFrame]) -> DataFrame:
    """Rows per training applicant in four history tables (NULL when none)."""
    out = train.select("SK_ID_CURR")
    for table, name in HISTORY_COUNTS.items():
        out = out.join(row_counts(history[table], "SK_ID_CURR", name), "SK_ID_CURR", "left")
    return out


def application_ratios(train: DataFrame) -> DataFrame:
    """Training applications with the loan-to-income, annuity-to-income and annuity-length ratios."""
    return train.withColumns(
        {
            "LOAN_INCOME_RATIO": safe_divide(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")),
            "ANNUITY_INCOME_RATIO": safe_divide(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
            "ANNUITY LENGTH": safe_divide(F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")),
        }
    )


def exploratory_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """Training applications with three ratios, then each per-applicant piece
    in turn; a column whose name is already taken gets the piece's suffix.

    A history table is grouped and joined once, for all pieces taken from it."""
    key, month = "SK_ID_CURR", "MONTHS_BALANCE"
    prev, bureau, cards = (tables[t] for t in ("previous_application", "bureau", "credit_card_balance"))
    pos, payments = tables["pos_cash_balance"], tables["installments_payments"]
    means = lambda df: mean_columns(numeric_columns(df, exclude=IDS))
    count = lambda table: [F.count(F.lit(1)).alias(HISTORY_COUNTS[table])]

    def grouped(df: DataFrame, *pieces: list[Column]) -> DataFrame:
        # Pieces of one table may share names, so each is a struct until it is joined.
        return aggregate_by_key(df, key, [F.struct(*columns).alias(f"piece{i}") for i, columns in enumerate(pieces)])

    status = latest_bureau_status(bureau, tables["bureau_balance"])
    card_means = recency_weighted_columns(numeric_columns(cards, exclude=IDS))
    modes = string_columns(prev)
    loans = grouped(prev, loan_count_and_total(), means(prev), mode_columns(modes))
    loans = coded_modes(loans.select(key, "piece0", "piece1", "piece2.*"), prev)
    # Per table: its pieces, and the suffix of each.
    sources = [
        (loans.select(key, "piece0", "piece1", F.struct(*modes).alias("piece2")), ("_PREV", "_PAVG", "_BAVG")),
        (grouped(cards, card_means, latest_columns(month, string_columns(cards)), count("credit_card_balance")), ("_CCAVG", "_CCAVG", "_CNT")),
        (grouped(bureau, means(bureau), count("bureau")), ("_BAVG", "_CNT")),
        (status.select(key, F.struct(*[c for c in status.columns if c != key]).alias("piece0")), ("_B_B",)),
        (
            grouped(pos, recency_weighted_columns(POS_WEIGHTED_COLUMNS), latest_columns(month, string_columns(pos)), count("pos_cash_balance")),
            ("_CAVG", "_CAVG", "_CNT"),
        ),
        (grouped(payments, means(payments), count("installments_payments")), ("_IAVG", "_CNT")),
    ]
    out = application_ratios(tables["application_train"])
    for pieces, suffixes in sources:
        out = join_pieces(out, pieces, key, suffixes)
    last = list(HISTORY_COUNTS.values())
    return out.select(*[qcol(c) for c in out.columns if c not in last], *last)


def run_previous_loan_count_and_total(spark, source_dir: str) -> DataFrame:
    """Number of earlier applications and their total credit per applicant."""
    return previous_loan_count_and_total(read_table(spark, source_dir, "previous_application"))


def run_previous_application_means(spark, source_dir: str) -> DataFrame:
    """Mean of every numeric column of earlier applications per applicant, ids left out."""
    return numeric_means(read_table(spark, source_dir, "previous_application"))


def run_previous_category_modes(spark, source_dir: str) -> DataFrame:
    """Most frequent sorted code of each string column of earlier applications per applicant."""
    return category_modes(read_table(spark, source_dir, "previous_application"))


def run_card_recency_weighted_means(spark, source_dir: str) -> DataFrame:
    """Recency-weighted mean of every numeric card column per applicant."""
    return weighted_means(read_table(spark, source_dir, "credit_card_balance"))


def run_latest_card_status(spark, source_dir: str) -> DataFrame:
    """String columns of each applicant's most recent card month."""
    return latest_status(read_table(spark, source_dir, "credit_card_balance"))


def run_history_latest_rows(spark, source_dir: str) -> DataFrame:
    """The most recent card row and point-of-sale row of every applicant."""
    t = read_tables(spark, source_dir, ("credit_card_balance", "pos_cash_balance"))
    cards = t["credit_card_balance"].select(*LATEST_CARD_COLUMNS)
    return history_latest_rows(cards, t["pos_cash_balance"].select(*LATEST_POS_COLUMNS))


def run_bureau_means(spark, source_dir: str) -> DataFrame:
    """Mean of every numeric bureau column per applicant, ids left out."""
    return numeric_means(read_table(spark, source_dir, "bureau"))


def run_latest_bureau_status(spark, source_dir: str) -> DataFrame:
    """Latest monthly bureau status per applicant through the applicant's credits."""
    t = read_tables(spark, source_dir, ("bureau", "bureau_balance"))
    return latest_bureau_status(t["bureau"], t["bureau_balance"])


def run_pos_recency_weighted_means(spark, source_dir: str) -> DataFrame:
    """Recency-weighted instalment counts and days past due per applicant."""
    return weighted_means(read_table(spark, source_dir, "pos_cash_balance"), POS_WEIGHTED_COLUMNS)


def run_latest_pos_status(spark, source_dir: str) -> DataFrame:
    """Contract status of each applicant's most recent point-of-sale month."""
    return latest_status(read_table(spark, source_dir, "pos_cash_balance"))


def run_installment_means(spark, source_dir: str) -> DataFrame:
    """Mean of every numeric repayment column per applicant, ids left out."""
    return numeric_means(read_table(spark, source_dir, "installments_payments"))


def run_applicant_history_counts(spark, source_dir: str) -> DataFrame:
    """Rows per training applicant in the bureau, card, point-of-sale and repayment tables."""
    t = read_tables(
        spark,
        source_dir,
        ("application_train", "bureau", "credit_card_balance", "pos_cash_balance", "installments_payments"),
    )
    return applicant_history_counts(t["application_train"], t)


def run_exploratory_matrix(spark, source_dir: str) -> DataFrame:
    """The exploratory applicant table, stored."""
    tables = read_tables(spark, source_dir)
    return store_table(spark, exploratory_matrix(tables), "exploratory_matrix")
