from __future__ import annotations

import re

from lendscope.llm import licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text):
    words = words_of(text)
    return sorted(
        (i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_and_notices(spark):
    permission = licences.NOTICES[0][1]
    texts = [
        None, "", "...", "MIT License mit-license MIT\nLicense", "Mitlicense; permit license", "CC BY cc by-nc", "GNU GENERAL public license é",
        "filler " * 3000 + permission + " filler" * 500, permission[:60], permission.replace("free", "no").upper(),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "apache license", 1)] * 2, "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in licences.scan_licences(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_words"] == len(words_of(text))
        assert sorted((p["start"], p["label"]) for p in got[i]["places"]) == places(text)
    held = {i: {n["label"] for n in r["notices"]} for i, r in got.items()}
    assert held[7] == held[9] == {"mit"} and not held[8] and not held[3]
    assert min(n["start"] for n in got[7]["notices"]) <= 3000
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_notices_equal_a_comparison_of_all_blocks(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = {r["doc_id"]: {(n["label"], n["start"]) for n in r["notices"]} for r in licences.scan_licences(docs).collect()}
    for r in docs.collect():
        words, want = words_of(r["text"]), set()
        for label, notice in licences.NOTICES:
            own = licences.notice_words(notice)
            for start in range(0, max(1, len(words)), len(own)):
                share = len(set(own) & set(words[start : start + 2 * len(own)])) / len(set(own))
                if share >= licences.CONTAINMENT - 1e-9:
                    want.add((label, start))
        assert got[r["doc_id"]] == want


def test_whole_corpus(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = licences.run_licence_scan(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = places(texts[r["doc_id"]])
        assert (r["n_words"], r["n_base"]) == (len(words_of(texts[r["doc_id"]])), len(want))
        assert (r["first_word"], r["last_word"]) == ((want[0][0], want[-1][0]) if want else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in want}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
