"""Corpus pipeline: remove toxic documents, boilerplate, near-duplicates and benchmark contamination, then tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema. The data
directory provides the labelled training documents for the toxicity model, and the benchmark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import bpe
from tallymill.llm.decontamination import Decontaminator
from tallymill.llm.line_dedup import LineDedup
from tallymill.llm.minhash import MinHash
from tallymill.llm.queries import TOXIC_SCORE, toxicity_model
from tallymill.llm.tables import load
from tallymill.workspace import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text alone; null is treated as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXIC_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate and drop boilerplate-only documents. Null and empty texts pass through unchanged.

    Syndicated articles are left intact, so that the next stage keeps one full copy rather than fragments of each.
    """
    return LineDedup(spare_copies=True).clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Identical rows are collapsed into one. Rows with no words or a null id are always kept.
    """
    return MinHash(threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return Decontaminator().drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE token ``ids`` and ``n_tokens`` for every row. A null or empty text yields no tokens."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
