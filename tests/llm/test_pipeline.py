"""Stages of the corpus pipeline on small made-up documents, and the whole run."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _block int"
PASSAGE = "Dieser Absatz über Flüsse steht in mehreren Texten und soll nur einmal bleiben, egal wo er beginnt. "


@pytest.fixture(scope="module")
def words():
    return [" ".join(f"{w}{i}-{k}" for k in range(40)) for i, w in enumerate(["aa", "bb", "cc", "dd", "ee"])]


def _docs(spark, texts, lang=None):
    rows = [(i, t, lang, "s", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts(df):
    assert df.columns == pipeline.COLUMNS
    return {r.doc_id: r.text for r in df.collect()}


def test_cut_repeats_keeps_characters(spark, words):
    # U+FFFD in the original stays; half characters at a cut go.
    texts = [words[0] + PASSAGE, words[1] + " � ü" + PASSAGE + "� end", None, "", PASSAGE]
    found = _texts(pipeline.cut_repeats(spark, _docs(spark, texts), ""))
    assert found[0] == texts[0] and found[2] is None and found[3] == "" and 4 not in found
    assert found[1].startswith(words[1] + " �") and found[1].endswith("� end")
    assert found[1].count("�") == 2 and len(found[1]) < len(texts[1])
    assert _texts(pipeline.cut_repeats(spark, _docs(spark, texts).limit(0), "")) == {}


def test_languages(spark):
    texts = ["the river and the house are old", "der Fluss und das Haus sind alt", "123 456", None, ""] * 3
    docs = _docs(spark, texts).drop("lang").selectExpr(
        "*", "CASE doc_id % 5 WHEN 0 THEN 'en' WHEN 1 THEN 'de' END AS lang")
    found = _texts(pipeline.keep_languages(spark, docs, ""))
    assert sorted(found) == [i for i in range(15) if i % 5 < 2]


def test_each_language_is_predicted_once(spark, words):
    kept = pipeline.keep_languages(spark, _docs(spark, words, "en"), "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_personal_data_is_masked(spark, words):
    # Made-up address and number.
    texts = [words[0] + " write to ann@example.org or +1 202 555 0143 now", words[1], None]
    found = _texts(pipeline.mask_personal_data(spark, _docs(spark, texts), ""))
    assert "ann@example.org" not in found[0] and "555" not in found[0] and found[0].endswith(" now")
    assert found[1] == words[1] and not found[2]


def test_whole_run(spark, root):
    folder = os.path.join(root, "sf0.001")
    rows = pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").toPandas()
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert set(rows.doc_id) <= known and len(rows)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
