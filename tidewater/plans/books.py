"""Keyed book table: appends, merges, upserts, patches, deletes, expiry and schema growth.

``books`` is the stored table (``book_id`` is its key, though a key can appear
twice) and ``book_changes`` is a feed of change rows. Every job computes the next
table version as a DataFrame with the operators of ``tidewater.operators.changes``
and stores it in a new location.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changes
from tidewater.operators.aggregate import top_k
from tidewater.plans.common import output_path, source
from tidewater.session import kept_dir
from tidewater.sources.catalog import copy_table, register_table
from tidewater.sources.jdbc import read_jdbc_partitioned
from tidewater.streaming.sinks import KeyedStore, append_parquet, run_to_store
from tidewater.streaming.sources import stream_table

BOOK_COLUMNS = ["book_id", "book_author", "book_name", "book_pub_year", "book_price", "written_at", "ttl_seconds"]
CHANGE_COLUMNS = [
    "change_id",
    "book_id",
    "change_type",
    "book_author",
    "book_name",
    "book_pub_year",
    "book_price",
    "changed_at",
    "ttl_seconds",
]
VALUE_COLUMNS = ["book_author", "book_name", "book_pub_year", "book_price"]


def changes_of(feed: DataFrame, *kinds: str) -> DataFrame:
    """Change rows of the given kinds that name a book."""
    return feed.where(F.col("change_type").isin(list(kinds)) & F.col("book_id").isNotNull())


def as_book_rows(feed: DataFrame) -> DataFrame:
    """Change rows mapped to book rows: values copied, ``written_at`` = ``changed_at``."""
    return feed.select(
        "book_id", *VALUE_COLUMNS, F.col("changed_at").alias("written_at"), "ttl_seconds"
    )


def append_book_rows(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Books plus every inserted row, copies included."""
    inserts = feed.where(F.col("change_type") == "insert")
    return changes.append_rows(books.select(*BOOK_COLUMNS), as_book_rows(inserts))


def merge_book_changes(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Upserts (latest per key, ties to the larger change id) merged into the books."""
    upserts = changes.latest_per_key(
        changes_of(feed, "upsert"), ["book_id"], ["changed_at", "change_id"], CHANGE_COLUMNS
    )
    return changes.merge_upsert(books.select(*BOOK_COLUMNS), as_book_rows(upserts), ["book_id"])


def upsert_books_by_key(books: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per book: the newest of stored rows and upsert/insert changes.

    On equal time a change beats a stored row, a larger change id beats a smaller
    one, and between stored rows the larger publication year wins.
    """
    stored = books.select(
        *BOOK_COLUMNS,
        F.col("written_at").alias("__t"),
        F.lit(0).alias("__is_change"),
        F.lit(None).cast("long").alias("__change_id"),
    )
    incoming = changes_of(feed, "upsert", "insert").select(
        *[F.col(c) for c in ["book_id", *VALUE_COLUMNS]],
        F.col("changed_at").alias("written_at"),
        "ttl_seconds",
        F.col("changed_at").alias("__t"),
        F.lit(1).alias("__is_change"),
        F.col("change_id").alias("__change_id"),
    )
    order = ["__t", "__is_change", "__change_id", "book_pub_year", "book_author", "book_name", "book_price", "ttl_seconds"]
    newest = changes.latest_per_key(stored.unionByName(incoming), ["book_id"], order, BOOK_COLUMNS)
    return newest


def patch_books(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Partial updates: each column takes its latest non-null patched value."""
    return changes.patch_by_key(
        books.select(*BOOK_COLUMNS),
        changes_of(feed, "patch"),
        ["book_id"],
        VALUE_COLUMNS,
        ["changed_at", "change_id"],
        stamp_col="written_at",
        stamp_from="changed_at",
    )


def insert_new_books(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Books plus inserts (earliest per key) whose key the books lack."""
    first = changes.earliest_per_key(
        changes_of(feed, "insert"), ["book_id"], ["changed_at", "change_id"], CHANGE_COLUMNS
    )
    return changes.insert_if_absent(books.select(*BOOK_COLUMNS), as_book_rows(first), ["book_id"])


def delete_book_keys(books: DataFrame, feed: DataFrame) -> DataFrame:
    return changes.delete_by_keys(books.select(*BOOK_COLUMNS), changes_of(feed, "delete"), ["book_id"])


def delete_books_where(books: DataFrame, cond: Column | None = None) -> DataFrame:
    cond = F.col("book_pub_year") >= 1900 if cond is None else cond
    return changes.delete_where(books.select(*BOOK_COLUMNS), cond)


def clear_book_columns(books: DataFrame, cols=("book_price",), cond: Column | None = None) -> DataFrame:
    cond = F.col("book_pub_year") < 1900 if cond is None else cond
    return changes.clear_columns(books.select(*BOOK_COLUMNS), list(cols), cond)


EXPIRY_INSTANT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def expire_books(books: DataFrame, as_of: datetime = EXPIRY_INSTANT, default_ttl: int = 0) -> DataFrame:
    instant = F.lit(as_of.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return changes.expire_rows(books.select(*BOOK_COLUMNS), "written_at", "ttl_seconds", instant, default_ttl)


def change_rows_with_kind(feed: DataFrame) -> DataFrame:
    """Every change row as a book row that also carries ``change_id`` and ``change_type``."""
    return feed.select(
        "book_id", *VALUE_COLUMNS, F.col("changed_at").alias("written_at"), "ttl_seconds", "change_id", "change_type"
    )


def evolve_book_schema(books: DataFrame, feed: DataFrame) -> DataFrame:
    """Books followed by every change row, the table growing by change_id and change_type."""
    return changes.evolve_schema(books.select(*BOOK_COLUMNS), change_rows_with_kind(feed))


def top_priced_books(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most expensive rows with their 0-based position."""
    order = [F.col("book_price").desc(), F.col("book_id").asc(), F.col("book_pub_year").asc_nulls_last()]
    priced = books.select(*BOOK_COLUMNS).where(F.col("book_price").isNotNull())
    return top_k(priced, order + [F.col(c).asc() for c in ["book_author", "book_name", "written_at", "ttl_seconds"]], k, "position", base=0)


def book_price_stats(books: DataFrame) -> DataFrame:
    price = F.col("book_price").cast("double")
    return books.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(price).alias("priced_count"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).alias("sum_price"),
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return source(spark, source_dir, "books"), source(spark, source_dir, "book_changes")


def _version_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_path(spark, source_dir, name)}/{uuid.uuid4().hex}"


def _store_version(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_book_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the books, then append the inserted rows to the stored table."""
    books, feed = _inputs(spark, source_dir)
    path = _version_path(spark, source_dir, "books_appended")
    books.select(*BOOK_COLUMNS).write.parquet(path)
    inserts = as_book_rows(feed.where(F.col("change_type") == "insert"))
    inserts.write.mode("append").parquet(path)
    return spark.read.schema(books.select(*BOOK_COLUMNS).schema).parquet(path)


def _change_job(op, name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        books, feed = _inputs(spark, source_dir)
        return _store_version(spark, op(books, feed), _version_path(spark, source_dir, name))

    job.__name__ = f"{op.__name__}_job"
    job.__doc__ = f"{op.__name__} applied to the stored books, written as a new table version."
    return job


merge_book_changes_job = _change_job(merge_book_changes, "books_merged")
upsert_books_by_key_job = _change_job(upsert_books_by_key, "books_upserted")
patch_books_job = _change_job(patch_books, "books_patched")
insert_new_books_job = _change_job(insert_new_books, "books_inserted")
delete_book_keys_job = _change_job(delete_book_keys, "books_deleted_keys")


def delete_books_where_job(spark: SparkSession, source_dir: str) -> DataFrame:
    books, _ = _inputs(spark, source_dir)
    return _store_version(spark, delete_books_where(books), _version_path(spark, source_dir, "books_deleted"))


def clear_book_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    books, _ = _inputs(spark, source_dir)
    return _store_version(spark, clear_book_columns(books), _version_path(spark, source_dir, "books_cleared"))


def expire_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    books, _ = _inputs(spark, source_dir)
    return _store_version(spark, expire_books(books), _version_path(spark, source_dir, "books_expired"))


def evolve_book_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the books, append change rows with two more columns, and read the grown table."""
    books, feed = _inputs(spark, source_dir)
    path = _version_path(spark, source_dir, "books_evolved")
    books.select(*BOOK_COLUMNS).write.parquet(path)
    grown = change_rows_with_kind(feed)
    grown.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*grown.columns)


COPY_SCHEMA = (
    "book_id string, book_name string, book_author string, ttl_seconds int, "
    "book_pub_year int, book_price float, written_at timestamp"
)


def copy_book_table_job(spark: SparkSession, source_dir: str, database: str = "book_copies") -> DataFrame:
    """Copy the books into a table with another column order, replacing its rows, and into a new table."""
    books = source(spark, source_dir, "books")
    path = output_path(spark, source_dir, "books_reordered")
    reordered = register_table(spark, database, "reordered", path, schema=COPY_SCHEMA)
    copy_table(books, reordered, overwrite=True)
    spark.sql(f"DROP TABLE IF EXISTS {database}.same_layout")
    copy_table(books, f"{database}.same_layout", _version_path(spark, source_dir, "books_copied"))
    return spark.read.schema(COPY_SCHEMA).parquet(path)


def top_priced_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_priced_books(source(spark, source_dir, "books"))


def book_price_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_price_stats(source(spark, source_dir, "books"))


def range_partitioned_read(
    spark: SparkSession, url: str, table: str, lower: int = 1, upper: int = 1000, num_partitions: int = 8
) -> DataFrame:
    """Read the change table of a database in ``num_partitions`` parallel ranges of
    ``change_id``; the bounds only set the stride, so no row is lost or repeated."""
    rows = read_jdbc_partitioned(spark, url, table, "change_id", lower, upper, num_partitions)
    types = {"change_id": "bigint", "book_pub_year": "int", "book_price": "float", "changed_at": "timestamp", "ttl_seconds": "int"}
    return rows.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in CHANGE_COLUMNS])


# ---------------------------------------------------------------- streams of changes

UPSERT_STORE_COLUMNS = ["book_id", *VALUE_COLUMNS, "changed_at", "change_id"]


def stream_book_upserts(spark: SparkSession, feed_stream: DataFrame, store_path: str, checkpoint: str) -> DataFrame:
    """Keep the newest values per book from a stream of changes.

    Each micro-batch is reduced to its newest change per book and written to the
    keyed store; reading the store keeps the newest per book across batches, so a
    late change never overwrites a newer one and a replayed batch changes nothing.
    """
    order = ["changed_at", "change_id"]
    store = KeyedStore(store_path, ["book_id"], order)
    rows = changes_of(feed_stream, "upsert", "insert").select(*UPSERT_STORE_COLUMNS)

    def newest(batch: DataFrame) -> DataFrame:
        return changes.latest_per_key(batch, ["book_id"], order, UPSERT_STORE_COLUMNS)

    run_to_store(rows, store, checkpoint, output_mode="append", prepare=newest)
    return store.read(spark, UPSERT_STORE_COLUMNS)


def stream_book_upserts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _version_path(spark, source_dir, "book_upsert_stream")
    stream = stream_table(spark, source_dir, "book_changes")
    return stream_book_upserts(spark, stream, f"{base}/store", f"{base}/checkpoint")


FEED_COLUMNS = ["change_id", "book_id", "change_type", "book_price", "changed_at"]


def stream_book_change_feed(spark: SparkSession, feed_stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append the change feed's five columns to a table, each change id once."""
    rows = feed_stream.select(*FEED_COLUMNS).dropDuplicates(["change_id"])
    append_parquet(rows, table_path, checkpoint)
    return spark.read.schema(rows.schema).parquet(table_path)


def stream_book_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the changes that are new since the last run to the stored feed."""
    base = kept_dir(spark, source_dir, "book_change_feed")
    stream = stream_table(spark, source_dir, "book_changes")
    return stream_book_change_feed(spark, stream, f"{base}/table", f"{base}/checkpoint")
