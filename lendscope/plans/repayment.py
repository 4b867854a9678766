"""How borrowers repay: moves between monthly statuses, and loans set against their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import read_table, read_tables

# Columns that tell the instalments of a loan apart.
INSTALMENT = ("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT")


def bureau_status_transitions(balance: DataFrame) -> DataFrame:
    """How often credits move from one monthly status to another in the next month.

    If rows of a month disagree, the smallest status counts.  Months without status and
    gaps give no transition, and repeated rows make no difference."""
    monthly = balance.where(F.col("STATUS").isNotNull()).groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.min("STATUS").alias("status"))
    # A credit has one row per month of its life.
    months = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    following = F.lead(F.struct("MONTHS_BALANCE", "status")).over(months)
    moves = monthly.where(F.col("SK_ID_BUREAU").isNotNull()).withColumn("next", following)
    counts = (
        moves.where(F.col("next.MONTHS_BALANCE") == F.col("MONTHS_BALANCE") + 1)
        .groupBy(F.col("status").alias("from_status"), F.col("next.status").alias("to_status"))
        .agg(F.count("*").alias("transitions"))
    )
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))


def previous_loan_repayment(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """Each earlier loan with what was due and paid, and its unpaid and late instalments.

    Rows repeated in every column count once.  An instalment paid in several parts is due
    once, and is as late as its last part.  A loan without repayments has zeros, and no lateness.
    """
    parts = payments.distinct()
    paid_late = F.max("DAYS_ENTRY_PAYMENT") - F.first("DAYS_INSTALMENT")
    instalments = parts.groupBy(*INSTALMENT).agg(F.sum("AMT_PAYMENT").alias("paid"), paid_late.alias("late"))
    count = lambda condition: F.count_if(condition).cast("bigint")
    loans = instalments.groupBy("SK_ID_PREV").agg(
        F.count("*").alias("instalments"),
        count(F.col("paid").isNull()).alias("unpaid_instalments"),
        count(F.col("late") > 0).alias("late_instalments"),
        F.max("late").cast("double").alias("max_days_late"),
        F.sum("AMT_INSTALMENT").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
    )
    joined = prev.select("SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_STATUS", "AMT_CREDIT").join(loans, "SK_ID_PREV", "left")
    zeros = {c: 0 for c in loans.columns if c not in ("SK_ID_PREV", "max_days_late")}
    return joined.fillna(zeros)


def run_bureau_status_transitions(spark, source_dir: str) -> DataFrame:
    """Roll rates of all bureau credits."""
    return bureau_status_transitions(read_table(spark, source_dir, "bureau_balance"))


def run_previous_loan_repayment(spark, source_dir: str) -> DataFrame:
    """Amounts due and paid, unpaid and late instalments of every earlier loan."""
    t = read_tables(spark, source_dir, ("previous_application", "installments_payments"))
    return previous_loan_repayment(t["previous_application"], t["installments_payments"])
