"""Feature helpers shared by the model jobs."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexerModel
from pyspark.sql import DataFrame


def restore_categories(
    df: DataFrame, indexer: StringIndexerModel, index_col: str, out_col: str, position: int = 0
) -> DataFrame:
    """Map a category index column back to its label with the fitted indexer's labels.

    ``position`` picks the input column of a multi-column indexer.
    """
    labels = indexer.labelsArray[position]
    return IndexToString(inputCol=index_col, outputCol=out_col, labels=list(labels)).transform(df)


def unit_norm(features: str = "features", out: str = "features_normalized", p: float = 2.0) -> Transformer:
    """Scale each feature vector to unit length (L2 by default); an all-zero vector stays zero."""
    return Normalizer(inputCol=features, outputCol=out, p=p)
