"""Word frequencies in free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.text import words


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Count occurrences of each space-separated word (case-sensitive, including empty tokens)."""
    return (
        lines.select(F.explode(words(F.col(column))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
