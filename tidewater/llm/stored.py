"""Intermediate tables in the shared folder, readable by every executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidewater.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    The copy cuts the lineage: when an executor is lost, later stages reread the table
    instead of repeating the work before it. Its known size also lets the planner decide
    by itself whether a join side is small enough to broadcast.
    """
    path = f"{shared_dir(df.sparkSession)}/tidewater/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
