"""Keyed table changes on small hand-built tables: duplicate keys, null keys, null patch
values, null conditions, exact expiry and repeated application."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes
from tidewater.plans import books

BOOK_SCHEMA = (
    "book_id string, book_author string, book_name string, book_pub_year int, book_price float, "
    "written_at timestamp, ttl_seconds int"
)
CHANGE_SCHEMA = (
    "change_id bigint, book_id string, change_type string, book_author string, book_name string, "
    "book_pub_year int, book_price float, changed_at timestamp, ttl_seconds int"
)
T0 = dt.datetime(2025, 1, 1)


def _books(spark):
    return spark.createDataFrame(
        [
            ("b1", "Ann", "One", 1950, 10.0, T0, 0),
            ("b1", "Ann", "One", 1951, 11.0, T0, 0),
            ("b2", "Bo", "Two", None, None, T0, None),
            ("b3", "Cy", "Three", 1850, 5.0, T0, 3600),
        ],
        BOOK_SCHEMA,
    )


def t(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _changes(spark):
    return spark.createDataFrame(
        [
            (1, "b1", "upsert", "Ann B", "One", 1960, 12.0, t(2), None),
            (2, "b1", "upsert", "Ann C", "One", 1961, 13.0, t(1), None),
            (3, "b4", "upsert", "Di", "Four", 2001, 9.0, t(1), 0),
            (3, "b4", "upsert", "Di", "Four", 2001, 9.0, t(1), 0),
            (4, None, "upsert", "Nobody", "None", 2000, 1.0, t(1), 0),
            (5, "b2", "patch", None, "Two v2", None, 7.0, t(1), None),
            (6, "b2", "patch", "Bo 2", None, None, None, t(3), None),
            (7, "b9", "patch", None, "New", 1999, None, t(2), None),
            (8, "b3", "delete", None, None, None, None, t(1), None),
            (9, "b5", "insert", "Ed", "Five", 1990, 3.0, t(1), 0),
            (10, "b5", "insert", "Ed", "Five later", 1990, 3.0, t(2), 0),
            (11, "b1", "insert", "Ann", "Dup", 1900, 1.0, t(1), 0),
        ],
        CHANGE_SCHEMA,
    )


def test_merge_replaces_both_copies_of_a_duplicated_key_and_inserts_new_keys_once(spark):
    out = books.merge_book_changes(_books(spark), _changes(spark)).collect()
    b1 = [r for r in out if r.book_id == "b1"]
    assert len(b1) == 2 and all(r.book_author == "Ann B" and r.book_pub_year == 1960 for r in b1)
    assert len([r for r in out if r.book_id == "b4"]) == 1
    assert all(r.book_id is not None for r in out)
    assert {r.book_id for r in out} == {"b1", "b2", "b3", "b4"}


def test_upsert_by_key_is_idempotent_and_keeps_newest(spark):
    once = books.upsert_books_by_key(_books(spark), _changes(spark))
    twice = books.upsert_books_by_key(once, _changes(spark))
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r.book_id: r for r in once.collect()}
    assert rows["b1"].book_author == "Ann B"  # newest change, the late one loses
    assert rows["b5"].book_name == "Five later"
    assert len(rows) == 5


def test_patch_takes_latest_non_null_value_per_column(spark):
    rows = {r.book_id: r for r in books.patch_books(_books(spark), _changes(spark)).collect()}
    b2 = rows["b2"]
    assert (b2.book_author, b2.book_name, b2.book_price) == ("Bo 2", "Two v2", 7.0)
    assert b2.written_at == T0 + dt.timedelta(hours=3) and b2.ttl_seconds is None
    b9 = rows["b9"]
    assert (b9.book_author, b9.book_name, b9.book_pub_year, b9.ttl_seconds) == (None, "New", 1999, None)
    assert rows["b3"].book_name == "Three"


def test_insert_delete_clear_and_expire(spark):
    inserted = books.insert_new_books(_books(spark), _changes(spark)).collect()
    assert [r.book_name for r in inserted if r.book_id == "b5"] == ["Five"]
    assert len([r for r in inserted if r.book_id == "b1"]) == 2

    kept = books.delete_book_keys(_books(spark), _changes(spark)).collect()
    assert {r.book_id for r in kept} == {"b1", "b2"}

    where = books.delete_books_where(_books(spark)).collect()
    assert {(r.book_id, r.book_pub_year) for r in where} == {("b2", None), ("b3", 1850)}

    cleared = {r.book_id: r for r in books.clear_book_columns(_books(spark)).collect()}
    assert cleared["b3"].book_price is None and cleared["b2"].book_name == "Two"

    expiry = T0 + dt.timedelta(seconds=3600)
    alive = books.expire_books(_books(spark), as_of=expiry.replace(tzinfo=dt.timezone.utc)).collect()
    assert "b3" not in {r.book_id for r in alive}  # expires exactly at the instant
    assert len(alive) == 3


def test_schema_growth_keeps_old_rows_with_nulls(spark):
    grown = books.evolve_book_schema(_books(spark), _changes(spark))
    assert grown.columns[-2:] == ["change_id", "change_type"]
    rows = grown.collect()
    assert len(rows) == 4 + 12
    assert sum(1 for r in rows if r.change_id is None) == 4


def test_delete_where_keeps_unknown_condition(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    assert sorted(r.x if r.x is not None else -1 for r in changes.delete_where(df, F.col("x") > 2).collect()) == [-1, 1]


def test_overwrite_keeps_schema_and_upsert_orders_by_columns(spark):
    import pytest

    books_df = _books(spark)
    assert changes.overwrite_rows(books_df, books_df.limit(1)).count() == 1
    with pytest.raises(ValueError):
        changes.overwrite_rows(books_df, books_df.drop("ttl_seconds"))
    newest = changes.upsert_by_key(books_df, ["book_id"], ["book_pub_year"]).collect()
    assert {r.book_id: r.book_pub_year for r in newest}["b1"] == 1951


def test_merges_reject_two_rows_for_one_key(spark):
    books = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    twice = spark.createDataFrame([("a", 3), ("a", 4)], "k string, v int")
    with pytest.raises(Exception, match="same key"):
        changes.merge_upsert(books, twice, ["k"]).collect()
