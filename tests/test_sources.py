"""Reading and writing tables: declared schemas, NaN, missing-value tokens."""

from __future__ import annotations

import csv
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from lendscope.operators.relational import exclude_value, select_matching, top_and_bottom
from lendscope.plans.profiles import column_contents
from lendscope.sources.schemas import TABLE_NAMES, table_schema
from lendscope.sources.tables import csv_scan, input_state, read_table, write_features, write_parquet


def test_declared_schemas_match_files(spark, small_dir):
    for name in TABLE_NAMES:
        raw = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in table_schema(name)]


def test_nan_becomes_null_on_read(spark, small_dir):
    bureau = read_table(spark, small_dir, "bureau")
    assert bureau.where(F.isnan("AMT_CREDIT_SUM_DEBT")).count() == 0
    raw = spark.read.parquet(os.path.join(small_dir, "bureau.parquet"))
    assert raw.count() == bureau.count()
    assert bureau.where(F.col("AMT_CREDIT_SUM_DEBT").isNull()).count() == raw.where(
        F.col("AMT_CREDIT_SUM_DEBT").isNull() | F.isnan("AMT_CREDIT_SUM_DEBT")
    ).count()


def test_input_state_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    one, parts = f"{folder}/bureau.parquet", f"{folder}/bureau_balance.parquet"
    spark.range(5).repartition(3).write.parquet(parts)
    spark.range(5).write.parquet(f"{one}/year=2020")
    names = ("bureau", "bureau_balance")
    before = input_state(spark, folder, names)
    assert before == input_state(spark, folder, names)
    assert sum(".parquet/part-" in path for path, *_ in before) == 3
    spark.range(2).write.parquet(f"{one}/year=2021")
    after = input_state(spark, folder, names)
    assert set(before) < set(after) and input_state(spark, folder, names[1:]) == input_state(spark, folder, ["bureau_balance"])


def test_csv_scan_reads_tokens_and_infinities(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    # Made-up rows: an 'NA' token, an infinity, a value holding a comma and the
    # 'XNA' category that must stay a value.
    with open(path, "w") as fh:
        fh.write('id,kind,amount\n1,NA,inf\n2,"Spouse, partner",2.5\n3,XNA,\n')
    rows = {r["id"]: r for r in csv_scan(spark, path, "id long, kind string, amount double").collect()}
    assert rows[1]["kind"] is None and rows[1]["amount"] == float("inf")
    assert rows[2]["kind"] == "Spouse, partner"
    assert rows[3]["kind"] == "XNA" and rows[3]["amount"] is None
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes)["amount"] == "double"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_comes_back_unchanged(spark, line_end):
    folder = tempfile.mkdtemp(prefix="csv-")
    texts = [" outer spaces ", 'quo"ted, text', '"', "line\nbreak", "windows\r\nbreak", "back\\slash", "\\\"", "é漢", "XAP", "n/a ", "Na"]
    # Made-up export: columns in another order than declared, missing-value tokens at the end.
    with open(os.path.join(folder, "t.csv"), "w", encoding="utf-8", newline="") as fh:
        rows = [(t, i, repr(i / 3)) for i, t in enumerate(texts)] + [(t, 99, t) for t in ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")]
        csv.writer(fh, lineterminator=line_end).writerows([("kind", "id", "amount"), *rows])
    got = csv_scan(spark, folder, "id int, amount double, kind string", line_end).orderBy("id").collect()
    assert [tuple(r) for r in got[: len(texts)]] == [(i, i / 3, t) for i, t in enumerate(texts)]
    assert [tuple(r) for r in got[len(texts) :]] == [(99, None, None)] * 8


def test_text_in_a_number_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("id\n1\n12x\n")
    with pytest.raises(Exception, match="12x"):
        csv_scan(spark, folder, "id int").collect()


def test_contents_of_columns(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "a ", -0.0), (2, None, 1.5), (2, "a", None)], "i int, s string, d double")
    rows = column_contents({"t": df, "none": df.limit(0)}).collect()
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in rows}
    assert got["t", "i"] == ("int", 4, 0, 2) and got["t", "s"] == ("string", 4, 1, 2) and got["t", "d"] == ("double", 4, 1, 2)
    assert got["none", "s"] == ("string", 0, 0, 0) and len(got) == 6


def test_write_features_round_trips(spark, tiny_dir):
    bureau = read_table(spark, tiny_dir, "bureau")
    for fmt in ("parquet", "csv"):
        back = write_features(bureau, tempfile.mkdtemp(prefix="feat-") + "/out", fmt)
        assert back.count() == bureau.count()
        assert back.exceptAll(bureau).count() == 0


def test_small_relational_helpers(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "x"), ("b", None, None), ("c", 3.0, "XNA"), ("d", 3.0, "y")], "name string, v double, g string"
    )
    assert exclude_value(df, "g", "XNA").count() == 3  # NULL kept
    assert select_matching(df, dtype="double").columns == ["v"]
    assert select_matching(df, contains="am").columns == ["name"]
    ends = {(r["end"], r["name"]) for r in top_and_bottom(df, "v", "name", top=1, bottom=1).collect()}
    assert ends == {("top", "c"), ("bottom", "a")}


def test_storing_a_table_leaves_no_shuffled_data(spark, tmp_path):
    places = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        found = [os.path.join(d, f) for place in places for d, _, files in os.walk(str(place)) for f in files if f.startswith("shuffle_")]
        return {f for f in found if f.endswith(".data")}

    before = shuffled()
    stored = write_parquet(spark.range(1000).repartition(3, "id"), str(tmp_path / "stored"))
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 1000
