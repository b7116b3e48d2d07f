"""Operators that work text by text, compared with plain statements of their results."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, language_id, packing, personal_data, quality_ledger, subwords, token_counts

# Invented texts; the addresses, numbers and keys in them belong to nobody.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "plain words and  double   spaces \n \n at odd places  ",
    "The QUICK brown fox, it's 12 o'clock\x0b\x1c\x85 <|endoftext|> é́ end ",
    "write to ann.b@mail.example.org_x@y.zz or +1 (988) 555-2485, from 10.0.0.256 and 010.1.2.3.4",
    "pay 4111 1111 1111 1111 not 4111-1111-1111-1112 now",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and password=b7db7aa4a5fcc78305',
    "one two three four five six one two three four five six seven\n" * 3,
    "word " * 40_000,
    "x" * 30_000,
    "word " * 40_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, -1) for i, t in enumerate(TEXTS)] + [(None, "no id here", "en", "s", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs):
    path = _vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).where("doc_id IS NOT NULL").collect():
        text = TEXTS[row.doc_id] or ""
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 2048), row.doc_id


def test_ids_are_encoded_in_small_parts(monkeypatch):
    path = _vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*TEXTS[:9], *(f"text {n} of many" for n in range(200))]
    cut, sizes = subwords.cut, []

    def measured(part):
        sizes.append(sum(len((t or "").encode()) for t in part.to_pylist()))
        return cut(part)

    monkeypatch.setattr(subwords, "cut", measured)
    monkeypatch.setattr(subwords, "ENCODED_BYTES", 500)
    encoder = subwords.PieceIds(subwords.read_vocabulary(path))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
    assert max(sizes) < 1000
    assert [len(a) for a in encoder.encode(pa.array([], pa.string()))] == [0, 0]


def test_packed_pieces_rebuild_every_document(docs):
    path = _vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    for number, text in enumerate(TEXTS):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == number)
        ends = [0] + [start + length for start, length in own]
        assert [start for start, _ in own] == ends[:-1]
        assert ends[-1] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 1024 or ends[-1].bit_count() == 1


def test_packing_spreads_the_cost():
    pieces = packing.pack([512] * 4 + [64] * 32, 1024)
    cost = Counter()
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += length + length * length / packing.QUADRATIC_UNIT
    assert max(cost.values()) - min(cost.values()) < 1


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_benchmark_hits_equal_a_window_scan(spark, pass_bytes):
    items = ["a b c d e f g h i j k l m n o", "short item here", None, "", "one"]
    texts = ["x a b c d e f g h i j k l m n o y", "A B C-short ITEM here! one", "c d e f g h i j k l m n o", None, "zzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_benchmark_words(docs, benchmark, pass_bytes=pass_bytes)
    rows = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found.withColumn("n_hit", decontamination.hit_words()).collect()}
    assert rows == {0: (17, 15, ["0"]), 1: (7, 4, ["1", "4"]), 2: (13, 13, ["0"]), 3: (0, 0, []), 4: (1, 0, [])}
    assert found.where(decontamination.is_contaminated()).count() == 3


@pytest.mark.parametrize("pass_bytes", [1 << 20, 15])
def test_rows_with_equal_ids_keep_their_own_benchmark_hits(spark, pass_bytes):
    docs = spark.createDataFrame([(None, "one two x"), (None, "x y three"), (7, "a b"), (7, "a b")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "one two"), (2, "three"), (3, "four five six")], "item_id int, text string")
    found = decontamination.find_benchmark_words(docs, benchmark, pass_bytes=pass_bytes).collect()
    assert sorted((r.doc_id or 0, list(r["items"])) for r in found) == [(0, ["1"]), (0, ["2"]), (7, []), (7, [])]


def test_quality_measurements(docs):
    for row in quality_ledger.measure(docs).where("doc_id IS NOT NULL").collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, row.doc_id


def test_scripts_without_case_do_not_shout(spark):
    texts = ["هذا نص قصير عن البحر والجبل والنهر في بلد بعيد جدا", "A LOUD LINE OF WORDS THAT NOBODY EVER WANTED TO READ TODAY"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    failed = {r.doc_id: r.failures for r in quality_ledger.ledger(quality_ledger.measure(docs)).collect()}
    assert failed == {0: 0, 1: 1 << list(quality_ledger.RULES).index("shouting")}


def test_ablations_count_single_causes(docs):
    entries = quality_ledger.ledger(quality_ledger.measure(docs))
    costs = {r.rule: r for r in quality_ledger.ablations(entries).collect()}
    assert costs["too_short"].failed >= costs["too_short"].failed_alone > 0
    assert {r.failed for r in quality_ledger.ablations(entries.limit(0)).collect()} == {0}


def test_personal_data_spans_and_redaction(docs):
    found = personal_data.find_personal_data(docs, keep=("text",))
    rows = {r.doc_id: r for r in found.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    values = {i: [(s.kind, TEXTS[i][s.start : s.end]) for s in rows[i].spans] for i in (5, 6, 7)}
    assert values[5] == [
        ("email", "ann.b@mail.example.org"),
        ("email", "_x@y.zz"),
        ("ip", "010.1.2.3"),
        ("phone", "+1 (988) 555-2485"),
    ]
    assert values[6] == [("card", "4111 1111 1111 1111")]
    assert [kind for kind, _ in values[7]] == ["secret", "secret"]
    assert rows[7].clean == 'token = "<secret>" and password=<secret>'
    assert rows[0].clean is None and rows[3].clean == TEXTS[3]


def test_texts_with_very_many_matches(spark):
    # Invented numbers, and addresses that belong to nobody.
    numbers = " ".join(str(10 + i % 90) for i in range(200_000))
    addresses = " ".join(f"a{i}@b.example +1 555 000 {i % 10000:04}" for i in range(10_000))
    docs = spark.createDataFrame([(1, numbers), (2, addresses)], "doc_id int, text string")
    found = personal_data.find_personal_data(docs, keep=("text",)).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].spans == [] and rows[1].clean == numbers
    ends = [(m[0], m.start(), m.end()) for m in re.finditer(r"a[0-9]+@b.example", addresses)]
    assert [(addresses[s.start : s.end], s.start, s.end) for s in rows[2].spans if s.kind == "email"] == ends
    assert rows[2].clean == " ".join(["<email> <phone>"] * 10_000)


def test_passwords_of_any_form_are_secrets(spark):
    # All passwords and keys here are made up for the test.
    texts = {
        'password = "hunter2!" # old': 'password = "<secret>" # old',
        '{"pwd": "correct horse", "n": 1}': '{"pwd": "<secret>", "n": 1}',
        "DB_PASSWD=swordfish, then go on": "DB_PASSWD=<secret>, then go on",
        "api_key: 'k-9'": "api_key: '<secret>'",
        "the password is not written here": "the password is not written here",
        "see path/to-some/file-2020-name/x for n = 12": "see path/to-some/file-2020-name/x for n = 12",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_personal_data(docs, keep=("text",))
    clean = {r.text: r.clean for r in found.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    assert clean == texts


def test_languages_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    hidden = docs.withColumn("label", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    found = language_id.identify_languages(hidden, declared_col="label").join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("doc_id % 2 = 1 AND lang IS NOT NULL")
    assert held_out.where("language = lang AND accepted").count() >= 0.95 * held_out.count()


def test_page_languages_use_markup_and_address(spark):
    html = '<html lang="fr"><body>{}</body></html>'
    pages = spark.createDataFrame(
        [(i, "https://a.example.fr/x", html.format("le chat est sur la table avec nous " * 3)) for i in range(5)]
        + [(9, None, None), (10, "nonsense", "<p>12 34</p>")],
        "page_id int, url string, html string",
    )
    rows = {r.page_id: r for r in language_id.page_languages(pages).collect()}
    assert rows[0].language == "fr" and rows[0].accepted
    assert not rows[9].accepted and not rows[10].accepted


def test_all_documents_and_pages_get_a_language(spark, small_dir):
    rows = language_id.languages_job(spark, small_dir).collect()
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        ids = [r[key] for r in rows if r.table == table]
        assert sorted(ids) == sorted(r[0] for r in spark.read.parquet(f"{small_dir}/{table}.parquet").select(key).collect())
    assert sum(r.accepted for r in rows if r.table == "pages") > 0


def test_pages_with_hidden_markup_language(spark, small_dir):
    pages = language_id.page_evidence(spark.read.parquet(f"{small_dir}/pages.parquet"))
    hidden = pages.withColumn("label", F.when(F.col("page_id") % 2 == 0, F.col("declared")))
    found = language_id.identify_languages(hidden, "page_id", "text", "label", "host", "suffix").join(pages, "page_id")
    held_out = found.where("page_id % 2 = 1 AND declared IS NOT NULL")
    assert held_out.where("language = declared").count() >= 0.9 * held_out.count()


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert token_counts.count_tokens(none, _vocabulary("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(none, _vocabulary("byte_bpe_50k.json")).count() == 0
    assert decontamination.find_benchmark_words(none, benchmark).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert language_id.identify_languages(none).count() == 0
