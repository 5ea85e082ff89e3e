"""Queries that run the corpus operators with production settings on a corpus folder's tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithwork.functions.rows import explode_rows
from kithwork.llm import near_duplicates
from kithwork.llm.corpus import assign_fold, read
from kithwork.llm.decontamination import contained_items
from kithwork.llm.language import fit_language_model
from kithwork.llm.line_dedup import drop_repeated_runs
from kithwork.llm.packing import pack_documents
from kithwork.llm.tokens import Tokenizer
from kithwork.llm.toxicity import fit_toxicity_model
from kithwork.llm.url_rules import ALLOW, BLOCK, judge_urls
from kithwork.llm.vector_search import top_inner_products

# Crawl policy rules: (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity on five-word shingles."""
    return near_duplicates.duplicate_groups(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read(spark, folder, "documents").withColumn("held_out", assign_fold(5) == 0)
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.label(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings in steps of 1/64 and find the top 20 inner products for every 20th one."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(64 * component.cast("double"))
        )

    embeddings = read(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% of the labels from training."""
    docs = read(spark, folder, "documents")
    is_held_out = assign_fold(4) == 2
    model = fit_toxicity_model(docs, read(spark, folder, "labels").filter(~is_held_out))
    return model.label(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, separating same-source and duplicate texts."""
    return pack_documents(read(spark, folder, "documents"), Tokenizer.from_file())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document."""
    deduplicated = drop_repeated_runs(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL according to the crawl policy."""
    rule_rows = explode_rows(
        ["verdict", "host", "path"], *([*map(F.lit, rule)] for rule in URL_RULES)
    )
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.range(1).select(rule_rows)).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    return contained_items(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
