"""Whitening of embeddings by exactly computed principal components.

Embeddings are rounded down to whole multiples of a small step, so that their scatter matrix is a
matrix of integers and sums over any number of tasks are exact. Its eigenvalues are the roots of
its characteristic polynomial, which the executors compute modulo one prime each. Only that matrix
and the components, whose size depends on the embeddings' dimensions, ever reach the driver.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spectrum import coefficient_bound, combine, eigenvectors, polynomial_modulo, primes_below, real_roots
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

COMPONENTS = 32
#: Steps per unit that embeddings are rounded down to.
STEPS = 64
#: Entries of so many steps or more cannot be told from errors; they count as not finite.
LARGEST = 1 << 40
_ROWS = 4096


def _whole(column: pa.Array):
    """``(rows, matrix)`` for each vector length: the usable vectors of a batch in whole steps."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    usable = np.abs(steps) < LARGEST
    bad = np.bincount(owner[~usable], minlength=len(lengths)) > 0
    for length in np.unique(lengths[~bad & (lengths > 0)]).tolist():
        rows = np.flatnonzero(~bad & (lengths == length))
        yield rows, steps[(~bad & (lengths == length))[owner]].reshape(-1, length).astype(np.int64)


def _scatter(matrix: np.ndarray) -> np.ndarray:
    """``matrix.T @ matrix`` in exact integers; floating point serves where no digit can be lost."""
    most = int(np.abs(matrix).max(initial=1)) ** 2
    rows = (1 << 53) // max(most, 1)
    if rows < 64:
        whole = matrix.astype(object)
        return whole.T @ whole
    parts = (matrix[i : i + rows].astype(np.float64) for i in range(0, len(matrix), rows))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def _sums(vectors: DataFrame) -> dict[int, tuple[int, list[int], list[list[int]]]]:
    """For each vector length: how many vectors there are, their sum and their sum of products."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _whole(batch.column(0)):
                # A leading column of ones makes counts and sums part of the products.
                wide = np.hstack([np.ones((len(matrix), 1), np.int64), matrix])
                size = matrix.shape[1]
                total[size] = total.get(size, 0) + _scatter(wide)
        for size, products in total.items():
            i, j = np.triu_indices(size + 1)
            values = pa.array([Decimal(int(v)) for v in products[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), values], ["size", "i", "j", "value"])

    parts = map_batches(vectors, add, "size bigint, i bigint, j bigint, value decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for row in parts.groupBy("size", "i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        products = found.setdefault(row.size, np.zeros((row.size + 1, row.size + 1), object))
        products[row.i, row.j] = products[row.j, row.i] = int(row.value)
    return {size: (p[0, 0], p[0, 1:].tolist(), p[1:, 1:].tolist()) for size, p in found.items()}


def _eigenvalues(spark: SparkSession, matrix: list[list[int]], most: int) -> list[Fraction]:
    """The largest positive eigenvalues; executors reduce the matrix modulo one prime at a time."""
    trace = sum(row[i] for i, row in enumerate(matrix))
    primes = primes_below(1 << 31, coefficient_bound(trace, len(matrix)))

    def reduce(batches):
        whole = np.array(matrix, object)
        for batch in batches:
            rests = [polynomial_modulo(whole, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rests, pa.list_(pa.int64()))], ["prime", "rest"])

    rows = map_batches(spark.createDataFrame([(p,) for p in primes], "prime bigint"), reduce, "prime bigint, rest array<bigint>")
    return real_roots(combine((r.prime, r.rest) for r in rows.collect()), most)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and principal component, the strongest component first.

    * ``n``: number of usable vectors, over which all covariances are taken
    * ``deviation``: squared length of ``n`` times the vector's difference from the mean, in steps
    * ``whitened``: the difference from the mean along the component, in standard deviations
    * ``explained``: the component's share of the total variance
    * ``identity_error``: by how much the covariance of all whitened vectors misses the identity

    Null vectors and those with null, non-finite or absurdly large entries are left out, as are
    vectors of another length than most (the longer one, if two are equally common). Components
    without variance are left out too, so equal vectors, a single one or none give no rows.
    Repeated rows count each time; null ids are kept; other columns are left out.
    """
    spark = vectors.sparkSession
    both = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = both.schema["id"].dataType.simpleString()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"`{id_col}` {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"

    found = _sums(both.select("vector"))
    size = max(found, key=lambda s: (found[s][0], s), default=0)
    n, total, products = found.get(size, (0, [], []))
    matrix = [[n * v - a * b for v, b in zip(row, total)] for row, a in zip(products, total)]
    roots = _eigenvalues(spark, matrix, components) if any(row[i] for i, row in enumerate(matrix)) else []
    if not roots:
        return spark.createDataFrame([], schema)
    scale = eigenvectors(matrix, roots) / np.sqrt([float(r) for r in roots])[:, None]
    trace = sum(row[i] for i, row in enumerate(matrix))
    explained = np.array([float(r / trace) for r in roots])

    def differences(batch_column):
        """``n`` times each vector's difference from the mean, exactly."""
        for rows, whole in _whole(batch_column):
            if whole.shape[1] == size:
                wide = n * int(np.abs(whole).max(initial=1)) >= 1 << 61
                yield rows, (whole.astype(object) if wide else whole) * n - np.array(total, object if wide else np.int64)

    def spread(batches):
        sums = np.zeros((len(roots) + 1, len(roots) + 1))
        for batch in batches:
            for _, difference in differences(batch.column(1)):
                white = np.hstack([np.ones((len(difference), 1)), difference.astype(np.float64) @ scale.T])
                sums += white.T @ white
        i, j = np.triu_indices(len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums[i, j])], ["i", "j", "value"])

    covariance = np.zeros((len(roots) + 1, len(roots) + 1))
    for row in map_batches(both, spread, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        covariance[row.i, row.j] = covariance[row.j, row.i] = row.value / n
    mean = covariance[0, 1:]
    error = float(np.abs(covariance[1:, 1:] - np.outer(mean, mean) - np.eye(len(roots))).max())

    def project(batches):
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            for rows, difference in differences(batch.column(1)):
                white = difference.astype(np.float64) @ scale.T
                exact = difference if size * int(np.abs(difference).max(initial=0)) ** 2 < 1 << 63 else difference.astype(object)
                deviation = pa.array([Decimal(v) for v in (exact * exact).sum(axis=1).tolist()], pa.decimal128(38, 0))
                row = np.repeat(np.arange(len(rows)), len(roots))
                component = np.tile(np.arange(len(roots)), len(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows[row])),
                        pa.array(component + 1, pa.int32()),
                        pa.array(np.full(len(row), n)),
                        deviation.take(pa.array(row)),
                        pa.array(white.ravel()),
                        pa.array(explained[component]),
                        pa.array(np.full(len(row), error)),
                    ],
                    names,
                )

    return map_batches(both, project, schema)


def whitened_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their 32 strongest components, scaled to unit variance."""
    white = whiten(spark.read.parquet(table_path(source_dir, "embeddings")))
    return white.withColumn("deviation", F.col("deviation").cast("bigint"))
