"""Stream rollups and table refreshes end where the batch jobs end."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_match
from lendscope.plans.features import bureau_balance_features, installment_features, pos_cash_features
from lendscope.sources.tables import read_table
from lendscope.streaming.rollups import (
    INSTALLMENT_ROLLUP,
    POS_CASH_ROLLUP,
    VersionedRollup,
    bureau_balance_result,
    bureau_balance_rollup_spec,
    run_rollup_stream,
    table_stream,
)
from lendscope.streaming.upsert import FeatureTable


def split_table(source_dir: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files of a new folder, rows in a shuffled order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    n = data.num_rows
    order = list(range(n))
    order = order[1::2] + order[0::2]  # late rows: the second half of the ids arrives first
    data = data.take(order)
    paths = []
    for i in range(parts):
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{table}_part{i}.parquet")
        paths.append(path)
        pq.write_table(chunk, path + ".tmp")
    return folder, paths


def release(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


def test_installment_stream_survives_restart(spark, small_dir):
    folder, paths = split_table(small_dir, "installments_payments", 4)
    root = tempfile.mkdtemp(prefix="stream-state-")
    release(paths[:2])
    run_rollup_stream(spark, table_stream(spark, folder, "installments_payments", 1), INSTALLMENT_ROLLUP, root)
    release(paths[2:])
    rollup = run_rollup_stream(spark, table_stream(spark, folder, "installments_payments", 1), INSTALLMENT_ROLLUP, root)
    want = installment_features(read_table(spark, small_dir, "installments_payments")).toPandas()
    assert_frames_match(rollup.result().toPandas(), want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-6)
    commits = spark.read.parquet(f"{root}/commits").select("version").distinct().count()
    assert commits == 4


def test_replayed_batch_counts_once(spark, small_dir):
    payments = read_table(spark, small_dir, "installments_payments")
    first = payments.where(F.col("SK_ID_PREV") % 3 == 0)
    second = payments.where(F.col("SK_ID_PREV") % 3 != 0)
    root = tempfile.mkdtemp(prefix="replay-")
    rollup = VersionedRollup(spark, root, INSTALLMENT_ROLLUP)
    rollup.apply(first, 0)
    rollup.apply(second, 1)
    rollup.apply(second, 1)  # the same micro-batch delivered again after a failure
    want = installment_features(payments).toPandas()
    assert_frames_match(rollup.result().toPandas(), want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-6)


def test_pos_cash_stream_matches_batch(spark, small_dir):
    folder, paths = split_table(small_dir, "pos_cash_balance", 3)
    release(paths)
    root = tempfile.mkdtemp(prefix="pos-state-")
    rollup = run_rollup_stream(spark, table_stream(spark, folder, "pos_cash_balance", 1), POS_CASH_ROLLUP, root)
    want = pos_cash_features(read_table(spark, small_dir, "pos_cash_balance")).toPandas()
    assert_frames_match(rollup.result().toPandas(), want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-6)


def test_bureau_balance_stream_matches_batch(spark, small_dir):
    folder, paths = split_table(small_dir, "bureau_balance", 3)
    release(paths)
    root = tempfile.mkdtemp(prefix="bb-state-")
    rollup = run_rollup_stream(spark, table_stream(spark, folder, "bureau_balance", 1), bureau_balance_rollup_spec(), root)
    want = bureau_balance_features(read_table(spark, small_dir, "bureau_balance")).toPandas()
    assert_frames_match(bureau_balance_result(rollup).toPandas(), want, "SK_ID_BUREAU", rel=1e-9, abs_tol=1e-9)


def test_upsert_refreshes_only_touched_applicants(spark, small_dir):
    payments = read_table(spark, small_dir, "installments_payments")
    # Two refresh batches carved out of the table for the test.
    batch_a = payments.where(F.col("SK_ID_PREV") % 2 == 0)
    batch_b = payments.where(F.col("SK_ID_PREV") % 2 == 1)
    table = FeatureTable(spark, tempfile.mkdtemp(prefix="upsert-"), INSTALLMENT_ROLLUP)
    before = table.upsert(batch_a, 0).toPandas()
    after = table.upsert(batch_b, 1).toPandas()
    again = table.upsert(batch_b, 1).toPandas()  # rerun after a failure
    want = installment_features(payments).toPandas()
    assert_frames_match(after, want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-6)
    assert_frames_match(again, after, "SK_ID_CURR", rel=0, abs_tol=0)
    touched = {r[0] for r in batch_b.select("SK_ID_CURR").distinct().collect()}
    untouched_before = before[~before["SK_ID_CURR"].isin(touched)]
    untouched_after = after[~after["SK_ID_CURR"].isin(touched)]
    assert_frames_match(untouched_after, untouched_before, "SK_ID_CURR", rel=0, abs_tol=0)
    assert after["SK_ID_CURR"].is_unique


def test_new_category_value_in_a_later_batch(spark):
    # Made-up monthly rows: the second batch brings a status the first never had
    # and touches only one of the two applicants.
    schema = "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    first = spark.createDataFrame(
        [(1, 10, -2, 12.0, 10.0, "Active", 0, 0), (2, 20, -1, 6.0, None, "Active", 3, 0), (2, 20, -1, 6.0, None, "Active", 3, 0)], schema
    )
    second = spark.createDataFrame([(3, 20, -3, None, 1.0, "Completed", 5, 1), (3, 20, -4, 2.0, 1.0, None, 0, 0)], schema)
    third = spark.createDataFrame([(4, 10, -1, 1.0, 0.0, "Active", 1, 1)], schema)
    rollup = VersionedRollup(spark, tempfile.mkdtemp(prefix="grow-"), POS_CASH_ROLLUP)
    for i, b in enumerate((first, second, third)):
        rollup.apply(b, i)
    want = pos_cash_features(first.unionByName(second).unionByName(third)).toPandas()
    assert_frames_match(rollup.result().toPandas(), want, "SK_ID_CURR", rel=1e-12, abs_tol=1e-12)


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir):
    from lendscope.streaming.rollups import run_installment_features_stream

    folder = tempfile.mkdtemp(prefix="folder-layout-")
    payments = read_table(spark, small_dir, "installments_payments")
    payments.repartition(3).write.parquet(os.path.join(folder, "installments_payments.parquet"))
    got = run_installment_features_stream(spark, folder).toPandas()
    want = installment_features(payments).toPandas()
    assert_frames_match(got, want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-6)


def test_stream_with_no_input_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="empty-stream-")
    rollup = run_rollup_stream(spark, table_stream(spark, folder, "installments_payments"), INSTALLMENT_ROLLUP, tempfile.mkdtemp(prefix="empty-state-"))
    result = rollup.result()
    assert result.count() == 0 and result.columns[0] == "SK_ID_CURR"
