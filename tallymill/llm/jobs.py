"""Path-based jobs that wrap the operators and run by name from the CLI. Jobs can be chained via saved output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill import folders
from tallymill.llm import bpe
from tallymill.llm.decontamination import Decontaminator
from tallymill.llm.line_dedup import LineDedup
from tallymill.llm.minhash import MinHash
from tallymill.llm.quality import RuleEnsemble
from tallymill.llm.queries import END_OF_DOCUMENT_ID, TOXIC_SCORE
from tallymill.llm.spotsigs import SpotSigs
from tallymill.llm.substring_dedup import SubstringDedup
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.token_files import write_token_files
from tallymill.llm.toxicity import ToxicityModel
from tallymill.sources.tables import read_table


def drop_toxic(
    spark: SparkSession, documents: str, labels: str, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Train a toxicity model on a labelled subset (``doc_id``, ``toxic``) and drop toxic documents."""
    docs = read_table(spark, documents)
    return ToxicityModel.fit(docs, read_table(spark, labels)).drop_toxic(
        docs, threshold
    )


def train_toxicity(
    spark: SparkSession, documents: str, labels: str, model: str
) -> DataFrame:
    """Train a toxicity model, save it to a new directory for reuse, and return its feature terms."""
    folders.require_path_absent(spark, model)
    ToxicityModel.fit(read_table(spark, documents), read_table(spark, labels)).save(
        spark, model
    )
    return read_table(spark, f"{model}/terms").orderBy("position")


def score_toxicity(spark: SparkSession, documents: str, model: str) -> DataFrame:
    """Score documents with a saved toxicity model, including the terms and examples that explain each score."""
    return ToxicityModel.load(spark, model).score(read_table(spark, documents))


def score_quality(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Train a quality model on a labelled subset (``doc_id``, ``quality``) and score every document."""
    docs = read_table(spark, documents)
    return RuleEnsemble.fit(docs, read_table(spark, labels)).score(docs)


def strip_boilerplate(
    spark: SparkSession,
    documents: str,
    site: str = "source",
    min_sites: int = 10,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites."""
    return LineDedup(min_sites, site, spare_copies).clean(read_table(spark, documents))


def strip_repeats(spark: SparkSession, documents: str, window: int = 20) -> DataFrame:
    """Remove duplicate passages of at least ``window`` words, keeping the first occurrence."""
    return SubstringDedup(window).remove_repeats(read_table(spark, documents))


def drop_near_duplicates(
    spark: SparkSession, documents: str, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return MinHash(threshold).deduplicate(read_table(spark, documents))


def match_fingerprints(
    spark: SparkSession, documents: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents that share the same main content, ignoring surrounding boilerplate."""
    return SpotSigs(threshold).components(read_table(spark, documents))


def decontaminate(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that overlap any item in the benchmark table (``item_id``, ``text``)."""
    return Decontaminator().drop_contaminated(
        read_table(spark, documents), read_table(spark, benchmark)
    )


def count(
    spark: SparkSession, documents: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(read_table(spark, documents), tokenizer)


def encode(
    spark: SparkSession, documents: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document as token ids."""
    return bpe.encode(read_table(spark, documents), tokenizer)


def decode(
    spark: SparkSession, encoded: str, tokenizer: str | None = None
) -> DataFrame:
    """Decode a table of ``doc_id`` and token ``ids`` back to text."""
    return bpe.decode(read_table(spark, encoded), tokenizer)


def write_tokens(
    spark: SparkSession,
    documents: str,
    folder: str,
    end_id: int = END_OF_DOCUMENT_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all token ids to flat binary files in a new directory and return the file listing."""
    return write_token_files(read_table(spark, documents), folder, end_id, tokenizer)


JOBS = {
    "drop-toxic": drop_toxic,
    "train-toxicity": train_toxicity,
    "score-toxicity": score_toxicity,
    "score-quality": score_quality,
    "strip-boilerplate": strip_boilerplate,
    "strip-repeats": strip_repeats,
    "drop-near-duplicates": drop_near_duplicates,
    "match-fingerprints": match_fingerprints,
    "decontaminate": decontaminate,
    "count-tokens": count,
    "encode": encode,
    "decode": decode,
    "write-tokens": write_tokens,
}
