"""MLlib feature pipelines, model training, evaluation and scoring."""
