"""Every job with a SQL statement of its result agrees with DuckDB on the odd-rows tables
(nulls, repeated rows and repeated keys) and on the smallest scale."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidewater.plans import (
    books,
    books_sql,
)


def test_copying_books_again_changes_nothing(spark, odd_dir, odd_duck):
    books.copy_book_table_job(spark, odd_dir)
    assert_same(books.copy_book_table_job(spark, odd_dir), odd_duck, books_sql.COPY_BOOK_TABLE_SQL)
    assert spark.table("book_copies.same_layout").columns == books.source(spark, odd_dir, "books").columns
