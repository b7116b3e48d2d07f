"""Token counts of whole texts, for sizing and filtering a corpus before training.

Arrow functions encode batches and return lengths only, so no token id leaves a worker.
Batches hold about equally many bytes, and long texts are split where a new word starts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.subwords import PieceLengths, blocks, loaded, read_vocabulary
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

#: Context length of the models that the corpus is meant for.
CONTEXT_TOKENS = 2048


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file. No begin, end or padding
    tokens count. A null text counts as empty; repeated rows and null ids stay as they are;
    other columns are left out, whatever their names.
    """
    spec = read_vocabulary(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def lengths(batches):
        encoder = loaded(PieceLengths, spec)
        for batch in batches:
            for start, rows in blocks(batch.column(1)):
                part = batch.slice(start, rows)
                tokens = encoder.count(part.column(1))
                size = pc.cast(pc.fill_null(pc.binary_length(part.column(1)), 0), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), size, pa.array(tokens), pa.array(np.asarray(tokens > limit))],
                    [id_col, "n_bytes", "n_tokens", "over_limit"],
                )

    schema = f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_batches(docs.select(id_col, text_col), lengths, schema)


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents by the lower-casing word vocabulary."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
