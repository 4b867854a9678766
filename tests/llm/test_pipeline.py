from __future__ import annotations

import corpus_pipeline


def test_stages_in_order(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before, columns = docs.count(), docs.columns
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        counts[name] = docs.count()
    assert before > counts["quality classifier"] > counts["near copies"] == counts["secret scan"] > before / 2
    assert docs.where("text rlike '[0-9a-f]{32}'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_a_text_with_many_copies_stays_once(spark):
    clean = "The harbour was quiet that morning.\nTwo boats came in with the tide."
    rows = [(i, clean) for i in range(3, 15)] + [(None, clean), (20, "Only here.\nTwo boats came in with the tide."), (21, None), (22, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in left.collect()} == {
        3: (clean, len(clean)), 20: ("Only here.", 10), 21: (None, None), 22: ("", 0)
    }
    assert left.count() == 4


def test_columns_and_ids_pass_unchanged(spark, small_dir):
    # Columns named like those that the stages make themselves, a missing id and one above 2^53.
    large = (1 << 60) + 1
    rows = [(None, "No id here, but a text.", "en", "web", 23, "own", 7, "mine"), (large, "A large id and words.", "en", "web", 21, "own", 7, "mine"), (3, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string, n_lines int, secrets string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, small_dir).collect(), key=str) == sorted(docs.collect(), key=str)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in packed.collect()} == {None, large, 3}


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
