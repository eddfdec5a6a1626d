"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on only a few words, so neighbours over the full vocabulary would merely share a text's language and
topic. The features are therefore the terms associated with toxic labels, plus a length feature that distinguishes
a single word in a long text from the same word in a short one. Terms are words and word prefixes; prefixes
generalize to inflected forms not seen in the examples. Document frequencies are computed over the whole corpus.

The nearest neighbours cast a distance-weighted vote. Platt scaling, fitted on the examples' leave-one-out votes,
calibrates the vote into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.llm.block_max import BlockMaxIndex, SparseRows
from tallymill.llm.blocks import (
    sizes_to_offsets,
    filter_by_text,
    build_list_array,
    map_blocks,
    offsets_to_segment_ids,
    concat_ranges,
    flatten_lists,
)
from tallymill.llm.labelled import sample_labelled_docs, sample_order
from tallymill.llm.lasso import logistic
from tallymill.llm.model_files import load_part, save_part
from tallymill.llm.tables import select_texts
from tallymill.llm.words import extract_normalized_words
from tallymill.workspace import materialize

_STEM_LENGTHS = range(3, 8)

# Feature selection thresholds: the log-likelihood ratio of a term's toxic rate against the base rate, the number of
# toxic examples containing it, and their share of its length-normalized frequency. Word counts are smoothed by adding
# _SMOOTHING_WORDS so that a very short text can't dominate that share.
_MIN_EVIDENCE = 8.0
_MIN_TOXIC_TEXTS = 2
_MIN_TOXIC_SHARE = 0.8
_SMOOTHING_WORDS = 50

# Weight of the length feature, used in place of an IDF.
_LENGTH_WEIGHT = 0.3

# Added to each neighbour's cosine distance so that an exact match doesn't override all other neighbours.
_MIN_DISTANCE = 0.05

_EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, cosine: double>>"


class TermCounts(NamedTuple):
    """Sparse document-term counts.

    ``vocabulary[term[i]]`` occurs ``count[i]`` times in text ``document[i]``; text ``d`` has ``n_words[d]`` words.
    """

    vocabulary: pa.Array
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class TermSpace:
    """The TF-IDF vocabulary: ``terms`` and their inverse document frequencies. Prefix terms end in ``*``."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized vectors of sqrt(term count) * IDF. The last dimension is the length feature."""
        term_counts = count_terms(texts, self.terms)
        ends = np.searchsorted(term_counts.document, np.arange(len(texts)), "right")
        weights = np.sqrt(term_counts.count) * self.idf[term_counts.term]
        weights = np.insert(
            weights, ends, np.sqrt(term_counts.n_words + 1) * _LENGTH_WEIGHT
        )
        offsets = np.append(0, ends) + np.arange(len(texts) + 1)
        norms = np.sqrt(np.bincount(offsets_to_segment_ids(offsets), weights**2))
        return SparseRows(
            np.insert(term_counts.term, ends, len(self.terms)),
            weights / norms[offsets_to_segment_ids(offsets)],
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: an index of labelled examples and a calibration curve that maps votes to probabilities."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        neighbours: int = 15,
        max_examples: int = 20_000,
        max_terms: int = 20_000,
        max_postings: int = 2_000_000,
    ) -> ToxicityModel:
        """Fit the model on the documents labelled 0 or 1 in ``labels[label_column]``.

        Samples at most ``max_examples`` of them, or fewer if their vectors exceed ``max_postings`` entries in
        total. This bounds the size of the model, which is broadcast to every executor, at about 40 bytes per posting.
        With no examples every score is 0.5, and with a single class every score is close to that label.
        """
        sample = materialize(
            sample_labelled_docs(docs, labels, label_column, max_examples), "examples"
        )
        terms = _select_toxic_terms(sample, max_terms)
        space = TermSpace(terms, _compute_idf(docs, terms))
        ids, example_labels, vectors = _vectorize_examples(sample, space, max_postings)
        index = BlockMaxIndex(vectors)

        neighbour_indices, cosines = index.search(vectors, neighbours + 1)
        non_self_positions = np.argsort(
            neighbour_indices == np.arange(len(ids))[:, None], axis=1, kind="stable"
        )[:, :neighbours]
        votes = _compute_weighted_votes(
            example_labels,
            *(
                np.take_along_axis(matrix, non_self_positions, axis=1)
                for matrix in (neighbour_indices, cosines)
            ),
        )
        return cls(
            space,
            index,
            ids,
            example_labels,
            neighbours,
            _fit_platt_scaling(votes, example_labels),
        )

    def score(self, docs: DataFrame, n_nearest: int = 3) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, the matched toxic ``terms`` and the ``nearest`` examples.

        The score depends only on the text, which is never truncated. A null text is scored as an empty one, which
        is treated like any other text without matched terms. Ties between neighbours are broken deterministically.
        Returns exactly one row per input row, even if its ``doc_id`` is null or duplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_blocks(
            select_texts(docs),
            lambda block: [
                block["doc_id"],
                *broadcast_model.value.assess(block["text"], n_nearest),
            ],
            f"doc_id long, score double, terms array<string>, nearest {_EVIDENCE_TYPE}",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return filter_by_text(
            docs, lambda texts: broadcast_model.value.assess(texts, 0)[0] < threshold
        )

    def assess(
        self, texts: pa.Array, n_nearest: int
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's score, matched toxic terms and ``n_nearest`` nearest examples."""
        vectors = self.space.vectors(texts)
        neighbour_indices, cosines = self.index.search(vectors, self.neighbours)
        scores = logistic(
            np.polyval(
                self.curve,
                _compute_weighted_votes(self.labels, neighbour_indices, cosines),
            )
        )

        matched_terms = self.space.terms.take(
            np.delete(vectors.terms, vectors.bounds[1:] - 1)
        )
        is_reported = (neighbour_indices >= 0) & (
            np.arange(self.neighbours) < n_nearest
        )
        fields = [
            self.example_ids[neighbour_indices[is_reported]],
            self.labels[neighbour_indices[is_reported]],
            cosines[is_reported],
        ]
        nearest = pa.StructArray.from_arrays(fields, ["doc_id", "label", "cosine"])
        terms = build_list_array(
            matched_terms, sizes_to_offsets(np.diff(vectors.bounds) - 1)
        )
        return (
            scores,
            terms,
            build_list_array(nearest, sizes_to_offsets(is_reported.sum(axis=1))),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the terms, example vectors and calibration curve as Parquet tables under a new ``folder``."""
        folders.require_path_absent(spark, folder)
        terms, weights, offsets = self.index.rows()
        vectors = {
            "terms": build_list_array(terms, offsets),
            "weights": build_list_array(weights, offsets),
        }
        save_part(spark, f"{folder}/terms", term=self.space.terms, idf=self.space.idf)
        save_part(
            spark,
            f"{folder}/examples",
            doc_id=self.example_ids,
            label=self.labels,
            **vectors,
        )
        save_part(
            spark, f"{folder}/voting", neighbours=[self.neighbours], curve=[self.curve]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by :meth:`save`. Scoring doesn't require the training corpus."""
        terms, examples, voting = (
            load_part(spark, f"{folder}/{part}")
            for part in ("terms", "examples", "voting")
        )
        space = TermSpace(
            terms["term"].cast(pa.large_string()), terms["idf"].to_numpy()
        )
        index = BlockMaxIndex(
            SparseRows(
                flatten_lists(examples["terms"])[0], *flatten_lists(examples["weights"])
            )
        )
        ids = examples["doc_id"].to_numpy()
        labels = examples["label"].to_numpy()
        return cls(
            space,
            index,
            ids,
            labels,
            voting["neighbours"][0].as_py(),
            flatten_lists(voting["curve"])[0],
        )


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the words and word prefixes in each text, restricted to ``vocabulary`` if given."""
    words = extract_normalized_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_ids = [np.arange(len(lengths))]
    terms = [words.distinct]
    for prefix_length in _STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths > prefix_length))
        terms.append(
            pc.utf8_replace_slice(
                words.distinct.take(word_ids[-1]), prefix_length, 1 << 31, "*"
            )
        )
    word_ids = np.concatenate(word_ids)
    terms = pa.concat_arrays(terms)
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()

    in_vocabulary = np.flatnonzero(term_ids >= 0)
    terms_by_word = term_ids[
        in_vocabulary[np.argsort(word_ids[in_vocabulary], kind="stable")]
    ]
    n_terms_per_word = np.bincount(word_ids[in_vocabulary], minlength=len(lengths))
    match_positions = np.flatnonzero(n_terms_per_word[words.codes])
    starts = sizes_to_offsets(n_terms_per_word)[words.codes[match_positions]]
    sizes = n_terms_per_word[words.codes[match_positions]]
    doc_term_keys = (
        np.repeat(offsets_to_segment_ids(words.bounds)[match_positions], sizes) << 32
        | terms_by_word[concat_ranges(starts, sizes)]
    )
    unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
    return TermCounts(
        vocabulary,
        unique_keys >> 32,
        unique_keys & 0xFFFFFFFF,
        counts,
        np.diff(words.bounds),
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most associated with toxicity, using sublinear term frequency (1 + ln(n)) as ``mentions``.

    Insults tend to repeat within a text, so they can be identified even in a language with few toxic examples.
    """

    def compute_term_stats(block: pa.RecordBatch) -> list:
        term_counts = count_terms(block["text"])
        is_toxic = block["label"].to_numpy()[term_counts.document]
        mentions = 1 + np.log(term_counts.count)
        normalized_tf = term_counts.count / (
            term_counts.n_words[term_counts.document] + _SMOOTHING_WORDS
        )
        stats = (
            is_toxic,
            mentions,
            mentions * is_toxic,
            normalized_tf,
            normalized_tf * is_toxic,
        )
        return [
            term_counts.vocabulary,
            *(np.bincount(term_counts.term, weights) for weights in stats),
        ]

    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.large_string())
    schema = "term string, toxic_texts long, mentions double, toxic_mentions double, use double, toxic_use double"
    partial_stats = map_blocks(sample, compute_term_stats, schema)
    totals = partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
    )
    totals = totals.filter(F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
    mentions = F.col("mentions")
    toxic_mentions = F.col("toxic_mentions")
    outcomes = ((toxic_mentions, base_rate), (mentions - toxic_mentions, 1 - base_rate))
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / (mentions * prior))).otherwise(
            0
        )
        for observed, prior in outcomes
    )
    # Round so that terms with equal scores tie regardless of floating-point summation order.
    term_score = F.round(log_likelihood_ratio, 6)
    is_toxic_term = (toxic_mentions > mentions * base_rate) & (
        F.col("toxic_use") >= F.col("use") * _MIN_TOXIC_SHARE
    )
    top_terms = (
        totals.filter(is_toxic_term & (term_score >= _MIN_EVIDENCE))
        .orderBy(term_score.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.large_string())


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_frequencies(block: pa.RecordBatch) -> list:
        counts = np.append(
            np.bincount(count_terms(block["text"], terms).term, minlength=len(terms)),
            len(block),
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_blocks(select_texts(docs), count_doc_frequencies, "term int, texts long")
        .groupBy("term")
        .sum("texts")
        .toArrow()
    )
    doc_frequencies = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(terms) + 1
    )
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _vectorize_examples(
    sample: DataFrame, space: TermSpace, max_postings: int
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Return example ids, labels and vectors, sorted by top-weighted term so similar examples share index blocks."""

    def vectorize(block: pa.RecordBatch) -> list:
        terms, weights, offsets = space.vectors(block["text"])
        return [
            block["doc_id"],
            block["label"],
            build_list_array(terms, offsets),
            build_list_array(weights, offsets),
        ]

    vectorized = map_blocks(
        sample,
        vectorize,
        "doc_id long, label int, terms array<int>, weights array<double>",
    )
    cumulative_postings = F.sum(F.size("terms")).over(Window.orderBy(*sample_order()))
    table = (
        vectorized.withColumn("postings", cumulative_postings)
        .filter(F.col("postings") <= max_postings)
        .toArrow()
        .sort_by("postings")
    )
    vectors = SparseRows(
        flatten_lists(table["terms"].combine_chunks())[0],
        *flatten_lists(table["weights"].combine_chunks()),
    )
    max_weight_indices = np.lexsort(
        (-vectors.weights, offsets_to_segment_ids(vectors.bounds))
    )[vectors.bounds[:-1]]
    order = np.lexsort(
        (vectors.weights[max_weight_indices], vectors.terms[max_weight_indices])
    )
    return (
        table["doc_id"].to_numpy()[order],
        table["label"].to_numpy()[order],
        vectors.take(order),
    )


def _compute_weighted_votes(
    labels: np.ndarray, neighbour_indices: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    weights = cosines / (1 - cosines + _MIN_DISTANCE)
    toxic_weight = (weights * np.append(labels, 0)[neighbour_indices]).sum(axis=1)
    return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite under perfect separation."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design_matrix = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = logistic(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            scores * (1 - scores)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - scores))
    if (
        coefficients[0] < 0
    ):  # The votes are uninformative, so predict the toxic base rate for every text.
        return np.array([0, np.log(targets.mean() / (1 - targets.mean()))])
    return coefficients
