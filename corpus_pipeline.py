"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory, from which it may
read auxiliary tables. Every stage except the last returns documents with their input columns.

Edge cases: Null and empty texts pass every filter and are packed as one end-of-text token. Texts
are never truncated, and nulls in other columns are tolerated. The first stage evaluates each row
independently. Later stages drop rows with a null id and deduplicate by id, and ties between
documents are broken by lowest id. Empty input produces empty output. Extra columns, regardless of
name, pass through every stage except the last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.files.folders import publishing
from kithwork.files.parquet import write_table
from kithwork.files.scratch import materialize, tidy
from kithwork.llm.corpus import read
from kithwork.llm.decontamination import drop_contaminated
from kithwork.llm.line_dedup import drop_repeated_runs
from kithwork.llm.near_duplicates import drop_duplicates
from kithwork.llm.packing import pack_documents, build_packed_sequences
from kithwork.llm.tokens import Tokenizer
from kithwork.llm.toxicity import fit_toxicity_model
from kithwork.session import start_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus ``labels`` table."""
    return fit_toxicity_model(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    is_changed = F.col("n_lines_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_row = (
        F.col("rest").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    deduped_df = drop_repeated_runs(nested_df).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(*(updated_row[name].alias(name) for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    return drop_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs, Tokenizer.from_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the corpus ``documents`` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. The previous stage's output is then deleted.
    """
    return output_of(spark, sf_dir, len(STAGES))


@tidy
def output_of(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages and return the materialized result."""
    if not n_stages:
        return read(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    return materialize(stage(spark, output_of(spark, sf_dir, n_stages - 1), sf_dir))


@tidy
def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the cleaned ``documents``, their ``placements`` and the token ``sequences``.

    All three are published together as Parquet tables in the new directory ``output``.
    """
    with publishing(spark, output) as staging_dir:
        docs = write_table(
            output_of(spark, sf_dir, len(STAGES) - 1), f"{staging_dir}/documents"
        )
        placements = write_table(pack(spark, docs, sf_dir), f"{staging_dir}/placements")
        write_table(
            build_packed_sequences(docs, placements, Tokenizer.from_file()),
            f"{staging_dir}/sequences",
        )


def main() -> None:
    """Run ``export`` from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    export(start_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
