"""Row-level table changes computed as DataFrames.

Each operator takes the current rows of a table and a set of changes and returns
the rows of the next table version; the caller writes that version to a new
location. Changes are first reduced to one row per key (with map-side combining,
so a key changed very often costs only its partial results), then joined to the
table on the key. Joins keep the table on the streamed side (left joins and
anti-joins), which adaptive execution can split when one key holds a large share
of the table, or avoid shuffling entirely by broadcasting a small change set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (nulls lowest)."""
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    values = [c for c in cols if c not in keys]
    reduced = rows.groupBy(*keys).agg(F.max_by(_struct(values), order_struct).alias("__row"))
    return reduced.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(*cols)


def earliest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (nulls lowest)."""
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    values = [c for c in cols if c not in keys]
    reduced = rows.groupBy(*keys).agg(F.min_by(_struct(values), order_struct).alias("__row"))
    return reduced.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(*cols)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """All target rows plus all new rows; nothing is deduplicated."""
    return target.unionByName(rows.select(*target.columns))


def overwrite_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace every row; the new rows must have the table's schema."""
    if [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in target.schema]:
        raise ValueError("an overwrite must keep the table's schema")
    return rows


def _key_match(keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"{prefix}{k}"))
    return cond


def _single(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows, which fail to compute if two of them have the same key."""
    values = [c for c in rows.columns if c not in keys]
    grouped = rows.groupBy(*keys).agg(F.any_value(_struct(rows.columns)).alias("__row"), F.count("*").alias("__n"))
    only = grouped.where(F.when(F.col("__n") == 1, True).otherwise(F.raise_error(F.lit("several change rows have the same key"))))
    return only.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(*rows.columns)


def _absent(rows: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key the target lacks; only target keys that the rows name are compared."""
    named = target.select(*keys).join(rows.select(*keys), list(keys), "left_semi")
    return rows.join(named, list(keys), "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key is in ``source`` and insert the other source rows.

    Two source rows with one key fail the merge, as it would be open which one wins. A key
    held twice by the target is replaced twice, so it stays duplicated; null source values
    overwrite.

    Updates are a left join of the table to the changes: adaptive execution can split
    a hot key's table rows across tasks, and turns the join into a broadcast at run
    time when the change set is small, so the table is not shuffled at all. Inserts
    are the change rows whose key the table lacks.
    """
    cols = target.columns
    source = _single(source.select(*cols), keys)
    marked = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__matched"))
    joined = target.join(marked, _key_match(keys, "__s_"), "left")
    hit = F.col("__matched").isNotNull()
    updated = joined.select(*[F.when(hit, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    return updated.unionByName(_absent(source, target, keys).select(*cols))


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is null stay."""
    return target.where(~F.coalesce(cond, F.lit(False)))


def clear_columns(target: DataFrame, cols: Sequence[str], cond: Column) -> DataFrame:
    """Null the listed columns in rows where ``cond`` is true; keep every row."""
    hit = F.coalesce(cond, F.lit(False))
    return target.select(
        *[F.when(hit, F.lit(None).cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    )


def evolve_schema(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that bring new columns; the table grows by them (old rows get nulls)."""
    return target.unionByName(rows, allowMissingColumns=True)


def upsert_by_key(candidates: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key among stored and incoming rows: the greatest ``order`` wins."""
    return latest_per_key(candidates, keys, order, candidates.columns)


def patch_by_key(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order: Sequence[str],
    stamp_col: str | None = None,
    stamp_from: str | None = None,
) -> DataFrame:
    """Change only the columns a patch supplies.

    Per key and column the value comes from the latest patch (by ``order``) where it
    is non-null; columns null in all its patches keep the stored value. ``stamp_col``
    takes the latest ``stamp_from`` of the key's patches. Keys absent from the
    target are inserted with their patched columns and nulls elsewhere. As in
    ``merge_upsert``, patched rows come from a left join and new keys from an
    anti-join, so a hot key never pins the whole table to one task.
    """
    order_struct = F.struct(*[F.col(o) for o in order])
    supplied = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"__p_{c}") for c in cols
    ]
    if stamp_col:
        supplied.append(F.max(F.col(stamp_from)).alias(f"__p_{stamp_col}"))
    reduced = patches.groupBy(*[F.col(k).alias(f"__p_{k}") for k in keys]).agg(*supplied, F.lit(True).alias("__patched"))
    joined = target.join(reduced, _key_match(keys, "__p_"), "left")
    hit = F.col("__patched").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.coalesce(F.col(f"__p_{c}"), F.col(c)).alias(c))
        elif c == stamp_col:
            out.append(F.when(hit, F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    patched = joined.select(*out)
    new_keys = _absent(reduced, target.select(*[F.col(k).alias(f"__p_{k}") for k in keys]), [f"__p_{k}" for k in keys])
    inserted = new_keys.select(
        *[
            F.col(f"__p_{c}").alias(c)
            if c in keys or c in cols or c == stamp_col
            else F.lit(None).cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ]
    )
    return patched.unionByName(inserted)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus the new rows whose key the target lacks."""
    return target.unionByName(_absent(rows, target, keys).select(*target.columns))


def delete_by_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not among ``doomed`` keys; all copies of a doomed key go."""
    return target.join(doomed.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), list(keys), "left_anti")


def expire_rows(target: DataFrame, written_at: str, ttl: str, as_of: Column, default_ttl: int = 0) -> DataFrame:
    """Rows still alive at ``as_of``: ttl 0 never expires, else ``written_at + ttl > as_of``."""
    t = F.coalesce(F.col(ttl), F.lit(default_ttl)).cast("long")
    alive = (t == 0) | (F.unix_micros(F.col(written_at)) + t * F.lit(1_000_000) > F.unix_micros(as_of))
    return target.where(F.coalesce(alive, F.lit(False)))
