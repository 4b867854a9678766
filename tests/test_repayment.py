"""Small hand-built histories of monthly statuses and payments, made up for the test."""

from __future__ import annotations

import pytest

from lendscope.plans.repayment import bureau_status_transitions, previous_loan_repayment


def test_transitions_skip_gaps_and_settle_conflicts(spark):
    rows = [
        (1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, "1"),  # a repeated row
        (2, -5, "0"), (2, -3, "0"),  # a gap
        (3, -2, "2"), (3, -2, "1"), (3, -2, None), (3, -1, "C"),  # conflicting rows: 1 counts
        (4, -2, "0"), (4, -1, None), (4, 0, "0"),  # a month without status
        (None, -2, "0"), (None, -1, "0"),
    ]
    balance = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["share"]) for r in bureau_status_transitions(balance).collect()}
    assert got == {("0", "1"): (1, 1.0), ("1", "1"): (1, 0.5), ("1", "C"): (1, 0.5)}


def test_instalments_paid_in_parts(spark):
    prev = spark.createDataFrame(
        [(i, 100 + i, "Approved", 50.0) for i in (1, 2, 3)], "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, AMT_CREDIT double"
    )
    payments = [
        (1, 1.0, 1, -90.0, 10.0, -95.0, 4.0), (1, 1.0, 1, -90.0, 10.0, -88.0, 6.0),  # two parts, the last one late
        (1, 1.0, 2, -60.0, 10.0, -61.0, 10.0), (1, 1.0, 2, -60.0, 10.0, -61.0, 10.0),  # one payment, repeated
        (1, 1.0, 3, -30.0, 10.0, None, None), (1, 1.0, 3, -30.0, 10.0, None, None),
        (2, 1.0, 1, -30.0, 5.0, -33.0, 5.0),
        (9, 1.0, 1, -30.0, 5.0, -33.0, 5.0),  # an unknown loan
    ]
    schema = "SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, AMT_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double"
    got = {r["SK_ID_PREV"]: tuple(r)[4:] for r in previous_loan_repayment(prev, spark.createDataFrame(payments, schema)).collect()}
    assert got == {1: (3, 1, 1, 2.0, 30.0, 20.0), 2: (1, 0, 0, -3.0, 5.0, 5.0), 3: (0, 0, 0, None, pytest.approx(0), pytest.approx(0))}
