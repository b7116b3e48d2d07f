"""Each stage of the corpus pipeline on invented documents with odd rows and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, spans string, _id int, key_id int, row_key string, others int"


@pytest.fixture(scope="module")
def source(spark, small_dir) -> str:
    return small_dir


@pytest.fixture(scope="module")
def texts(spark, source) -> dict:
    """Documents by id: prose of the landed table, one repeated, and rows without usable text."""
    rows = spark.read.parquet(f"{source}/documents.parquet").where("lang = 'en' AND length(text) BETWEEN 500 AND 3000").orderBy("doc_id").limit(12).collect()
    return {i: r.text for i, r in enumerate(rows)} | {20: rows[0].text, 30: None, 31: "", 32: "12 34"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "x", i, 0, "k", 1) for i, t in texts.items()]
    # The address is made up for the test.
    rows += [rows[3]] * 2 + [(None, "No id, but write to someone@mail.example about it.", None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, source, number):
    _, stage = corpus_pipeline.STAGES[number]
    assert stage(spark, docs, source).dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), source).count() == 0


def test_only_documents_in_a_language_stay(spark, docs, source):
    kept = [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, source).collect()]
    assert not {30, 31, 32} & set(kept) and kept.count(3) == 3 and set(range(12)) <= set(kept)


def test_one_document_of_each_group_stays(spark, docs, texts, source):
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, source).collect()]
    assert kept.count(3) == 1 and (0 in kept) != (20 in kept)
    assert {30, 31} <= set(kept)


def test_copied_benchmark_passages_go(spark, docs, source):
    passage = spark.read.parquet(f"{source}/benchmark.parquet").where("size(split(text, ' ')) > 20").first().text
    leaked = spark.createDataFrame([(99, f"As we read: {passage}")], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").unionAll(leaked)
    kept = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, both, source).collect()}
    assert 99 not in kept and {30, 31, 32} <= kept


def test_personal_data_is_replaced_and_counted(spark, docs, source):
    rows = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, source).collect()}
    assert rows[None].text == "No id, but write to <email> about it." and rows[None].n_chars == len(rows[None].text)
    assert rows[30].text is None and rows[1].spans == "x" and rows[1].others == 1


def test_all_that_is_left_is_packed(spark, docs, source):
    pieces = corpus_pipeline.pack_sequences(spark, docs, source)
    assert pieces.where("start + length = doc_tokens").count() == docs.count()
