"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import rows

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row count key hash lines runs kept words gaps hidden stack best cluster".split()
)


def table(spark, records, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with internal names, plus a dotted name and a map column."""
    extra_columns = [
        F.lit("extra").alias(name)
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names, "with.dot")
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def documents(spark, texts):
    """Build a documents DataFrame from texts or (id, text) pairs, adding conflicting columns."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(table(spark, records, "doc_id long, text string"))


class TextGenerator(random.Random):
    """Generate reproducible random text from a seed."""

    def words(self, n, letters="abcdefghijklmnopqrstuvwxyz"):
        return ["".join(self.choices(letters, k=self.randint(3, 11))) for _ in range(n)]

    def prose(self, n_words, **kwargs):
        return " ".join(self.words(n_words, **kwargs))

    def edited(self, text, n_edits):
        words = text.split()
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.prose(1)
        return " ".join(words)


def shingles(words, size=5):
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def assert_matches_sql(df, data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(f"FROM ({statement}) ORDER BY ALL NULLS FIRST")
        assert df.columns == expected.columns
        assert rows(df) == expected.fetchall() != []
