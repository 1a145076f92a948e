"""Model vocabulary: the distinct ``feature=value`` terms in the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vocabulary(df: DataFrame) -> list[str]:
    """Return the distinct elements of the ``terms`` column, most frequent first. Each maps to one model weight."""
    term_counts = (
        df.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    return term_counts.sort_by([("count", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()
