"""Predefined queries that each apply one operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import bpe
from tallymill.llm.decontamination import Decontaminator
from tallymill.llm.labelled import in_fold
from tallymill.llm.line_dedup import LineDedup
from tallymill.llm.minhash import MinHash
from tallymill.llm.quality import RuleEnsemble
from tallymill.llm.substring_dedup import SubstringDedup
from tallymill.llm.tables import load
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.toxicity import ToxicityModel
from tallymill.workspace import new_output_path

END_OF_DOCUMENT_ID = 0
CONTEXT_TOKENS = 512
NEAR_DUPLICATE_SIMILARITY = 0.85

# Minimum scores for classifying a document as toxic or as high quality.
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3

# Folds held out from each classifier's training data for evaluation.
TOXICITY_HOLDOUT = {"fold": 1, "folds": 3}
QUALITY_HOLDOUT = {"fold": 0, "folds": 5}


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files and return each document's location in them."""
    output_path = new_output_path(spark, "token-files")
    write_token_files(
        load(spark, data_dir, "documents"), output_path, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_path, with_ids=False)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(load(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return bpe.encode(load(spark, data_dir, "documents"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding the holdout fold."""
    train_labels = load(spark, data_dir, "labels").filter(~in_fold(**TOXICITY_HOLDOUT))
    return ToxicityModel.fit(load(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score with the supporting terms and examples."""
    scores = toxicity_model(spark, data_dir).score(load(spark, data_dir, "documents"))
    return _with_predictions(scores, in_fold(**TOXICITY_HOLDOUT), TOXIC_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high-quality prose."""
    docs = load(spark, data_dir, "documents")
    is_holdout = in_fold(**QUALITY_HOLDOUT)
    model = RuleEnsemble.fit(docs, load(spark, data_dir, "labels").filter(~is_holdout))
    return _with_predictions(model.score(docs), is_holdout, GOOD_SCORE)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate (lines that appear in many sources) from each document."""
    return LineDedup().report(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate earlier passages, and hash the remaining words joined by spaces."""
    deduplicated = SubstringDedup().remove_repeats(load(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component and flag the representative to keep."""
    return MinHash(NEAR_DUPLICATE_SIMILARITY).components(
        load(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains text from a benchmark item."""
    return Decontaminator().report(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def _with_predictions(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    evidence_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *evidence_columns,
    )
