"""The full history of the book table: every version of every book with its period of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.common import source, store
from tidewater.session import kept_dir

ATTRIBUTES = ["book_author", "book_name", "book_pub_year", "book_price"]


def book_events(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Loaded rows and changes as one table of events: key, time, kind, attributes and order.

    Copies of a change count once, and changes without a key are left out. ``tie`` orders events
    of one key at the same time: loaded rows first, by their values, then changes by their id.
    """
    loaded = books.select(
        "book_id",
        F.col("written_at").alias("at"),
        F.lit("upsert").alias("kind"),
        *ATTRIBUTES,
        F.struct(F.lit(0).alias("stage"), F.lit(None).cast("bigint").alias("id"), "book_pub_year", "book_author", "book_name", "book_price").alias("tie"),
    )
    changed = changes.where("book_id IS NOT NULL").dropDuplicates(["change_id"])
    nothing = [F.lit(None).cast(books.schema[c].dataType).alias(c) for c in ("book_pub_year", "book_author", "book_name", "book_price")]
    later = changed.select(
        "book_id",
        F.col("changed_at").alias("at"),
        F.col("change_type").alias("kind"),
        *[F.col(c).cast(books.schema[c].dataType) for c in ATTRIBUTES],
        F.struct(F.lit(1).alias("stage"), F.col("change_id").cast("bigint").alias("id"), *nothing).alias("tie"),
    )
    return loaded.unionAll(later)


def version_history(events: DataFrame) -> DataFrame:
    """One row per longest period in which a book exists with unchanged attributes.

    An upsert sets all attributes, an insert does so only while the book does not exist, a patch
    sets those it supplies and creates an absent book, and a delete removes the book. No key's
    events are gathered: windows pass over them in order, so a book may change any number of times.
    """
    order = Window.partitionBy("book_id").orderBy("at", "tie")
    # Whatever the last event was, the book exists after it unless it was a delete.
    existed = F.coalesce(F.lag("kind").over(order) != "delete", F.lit(False))
    effective = events.withColumn("existed", existed).where(~((F.col("kind") == "insert") & F.col("existed")))

    def current(name: str) -> Column:
        """The attribute's last value: only a patch without one leaves it alone."""
        sets = (F.col("kind") != "patch") | F.col(name).isNotNull()
        value = F.when(F.col("kind") != "delete", F.col(name))
        return F.last(F.when(sets, F.struct(value.alias("v"))), ignorenulls=True).over(order)["v"].alias(name)

    exists = (F.col("kind") != "delete").alias("exists")
    states = effective.select("book_id", "at", "tie", exists, *[current(c) for c in ATTRIBUTES])
    # Only the state after all events of an instant counts.
    settled = states.withColumn("next", F.lead("at").over(order)).where("next IS NULL OR next <> at").drop("next", "tie")

    timeline = Window.partitionBy("book_id").orderBy("at")
    state = F.struct("exists", *ATTRIBUTES)
    changes = settled.withColumn("same", F.lag(state).over(timeline).eqNullSafe(state)).where("NOT same")
    periods = changes.withColumn("valid_to", F.lead("at").over(timeline)).where("exists")
    return periods.select("book_id", F.col("at").alias("valid_from"), "valid_to", *ATTRIBUTES)


def book_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of all books to its table, replacing the earlier one, and read it back."""
    history = version_history(book_events(source(spark, source_dir, "books"), source(spark, source_dir, "book_changes")))
    return store(spark, history, kept_dir(spark, source_dir, "book_versions"))
