"""Lookup joins against dimension tables.

Dimensions are broadcast only after their row count is checked against a bound;
a dimension above the bound is joined with an ordinary shuffle join instead, so a
growing lookup never turns into an oversized broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast; larger ones are joined with a shuffle.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for any size.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Column,
    broadcast_dim: bool | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join that adds dimension columns; facts without a match keep null descriptions.

    A dimension key listed twice yields one row per listing, as in any equi-join.
    ``broadcast_dim`` skips the size check when the caller has already made it.
    """
    if broadcast_dim is None:
        dim = bounded_broadcast(dim, max_rows)
    elif broadcast_dim:
        dim = F.broadcast(dim)
    return fact.join(dim, on, "left")


def prefixed(dim: DataFrame, key: str, cols: Mapping[str, str], key_alias: str) -> DataFrame:
    """Project a dimension for one role: its key renamed and value columns renamed."""
    return dim.select(F.col(key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in cols.items()])


def role_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, tuple[str, Mapping[str, str]]],
    broadcast_dim: bool | None = None,
) -> DataFrame:
    """Use one dimension in several roles (pickup and dropoff, origin and destination).

    ``roles`` maps a role name to ``(fact key column, {dim column: output name})``.
    """
    if broadcast_dim is None:
        broadcast_dim = fits_broadcast(dim)
    out = fact
    for role, (fact_key, cols) in roles.items():
        alias_key = f"__{role}_key"
        side = prefixed(dim, key, cols, alias_key)
        out = lookup_join(out, side, F.col(fact_key) == F.col(alias_key), broadcast_dim=broadcast_dim)
        out = out.drop(alias_key)
    return out


def era_keyed_dimension(
    dim: DataFrame, code: str, abbreviation: str, value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a code list so both of its keys are joinable as text.

    Each row appears once under era ``'abbreviation'`` keyed by its abbreviation and
    once under era ``'code'`` keyed by the code's decimal text.
    """
    by_abbr = dim.where(F.col(abbreviation).isNotNull()).select(
        F.lit("abbreviation").alias("__era"),
        F.col(abbreviation).alias("__key"),
        F.col(code).alias("__code"),
        *value_cols,
    )
    by_code = dim.select(
        F.lit("code").alias("__era"),
        F.col(code).cast("string").alias("__key"),
        F.col(code).alias("__code"),
        *value_cols,
    )
    return by_abbr.unionByName(by_code)


def era_join(
    fact: DataFrame,
    keyed_dim: DataFrame,
    fact_key: str,
    era: Column,
    code_alias: str,
    value_aliases: Mapping[str, str],
    broadcast_dim: bool | None = None,
) -> DataFrame:
    """Left equi-join on ``(era, key text)`` against an ``era_keyed_dimension``.

    The dimension is broadcast if its size allows it, unless ``broadcast_dim`` decides.

    ``era`` evaluates to ``'abbreviation'`` for facts coded by abbreviation and to
    ``'code'`` for facts coded by number. Stating both cases as one equality keeps
    the join a hash join instead of a nested loop over a conditional key.
    """
    side = keyed_dim.select(
        F.col("__era").alias(f"__era_{code_alias}"),
        F.col("__key").alias(f"__key_{code_alias}"),
        F.col("__code").alias(code_alias),
        *[F.col(src).alias(dst) for src, dst in value_aliases.items()],
    )
    if fits_broadcast(keyed_dim) if broadcast_dim is None else broadcast_dim:
        side = F.broadcast(side)
    cond = (era == F.col(f"__era_{code_alias}")) & (F.col(fact_key) == F.col(f"__key_{code_alias}"))
    return fact.join(side, cond, "left").drop(f"__era_{code_alias}", f"__key_{code_alias}")
