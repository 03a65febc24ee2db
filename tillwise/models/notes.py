"""Metadata about a model fit, such as whether a simpler fallback model was used.

The metadata is stored in the predictions' schema, so it is persisted with them and available to the quality report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

_METADATA_KEY = "tillwise.model"


def with_model_metadata(
    predictions: DataFrame, **metadata: str | int | bool
) -> DataFrame:
    """Attach ``metadata`` to the last column, which holds the prediction."""
    return predictions.withMetadata(predictions.columns[-1], {_METADATA_KEY: metadata})


def get_model_metadata(predictions: DataFrame) -> dict[str, Column]:
    """Return the model metadata of ``predictions`` as literal columns for a report."""
    metadata = predictions.schema[-1].metadata.get(_METADATA_KEY, {})
    return {name: lit(metadata[name]) for name in sorted(metadata)}
