"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), implemented entirely with DataFrame operations.

Stop words such as articles are common in prose but rare in menus or advertisements. A signature combines such
an anchor word with the chain of content words after it, so a text's signature set captures its prose and ignores
boilerplate. Similar sets must have similar lengths, so sets are partitioned by length, and Jaccard similarity
is computed only within a partition and between adjacent partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bind_once
from tallymill.llm import linking
from tallymill.llm.tables import select_keyed_texts, select_texts, sanitize_text
from tallymill.workspace import materialize

# Articles, forms of "to be", conjunctions and prepositions in English, French, German and Spanish, one line each.
COMMON_WORDS = tuple("""
    the a an this that it is are was were be and or of to in on at for with by from as
    le la les un une des du est sont et ou que qui de en dans pour par sur avec au aux
    der die das den dem ein eine ist sind und oder nicht zu von mit für auf im
    el los las una es son y del al con por para se su
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain_length`` following content words, at stride ``spot_distance``.

    Words are lowercased runs of letters and digits; content words are those not in ``anchors``. The start of a text
    is also an anchor, and if a text has no other anchors, every word starts a chain. Texts are never truncated, and
    identical texts have identical fingerprints. A null text or one without words has an empty fingerprint.
    Each input row produces one output row, even with a null or duplicate ``doc_id``. Empty input produces empty output.
    """

    threshold: float = 0.8
    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the distinct 64-bit signatures of a non-null text, in ascending order."""

        def build_chain(content_hashes: Column, start: Column) -> list[Column]:
            return [
                F.get(content_hashes, start + (step + 1) * self.spot_distance - 1)
                for step in range(self.chain_length)
            ]

        def hash_chains(words: Column, content_hashes: Column) -> Column:
            anchor_positions = F.array_compact(
                F.transform(
                    words, lambda word, pos: F.when(word.isin(*self.anchors), pos)
                )
            )
            # An anchor's position minus the number of preceding anchors is the index of the next content word.
            anchored = F.transform(
                anchor_positions,
                lambda pos, i: F.xxhash64(
                    words[pos], *build_chain(content_hashes, pos - i)
                ),
            )
            start_signature = F.xxhash64(*build_chain(content_hashes, F.lit(0)))
            unanchored = F.transform(
                content_hashes,
                lambda _, pos: F.xxhash64(*build_chain(content_hashes, pos)),
            )
            return F.when(
                F.size(content_hashes) < F.size(words),
                F.concat(anchored, F.array(start_signature)),
            ).otherwise(unanchored)

        def build_signatures(words: Column) -> Column:
            content_hashes = F.transform(
                F.filter(words, lambda word: ~word.isin(*self.anchors)),
                lambda word: F.xxhash64(word),
            )
            return bind_once(content_hashes, partial(hash_chains, words))

        return F.sort_array(
            F.array_distinct(
                bind_once(
                    F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0),
                    build_signatures,
                )
            )
        )

    def partition(self, size: Column) -> Column:
        """Return a set's length partition. Sets that meet the threshold are in the same or adjacent partitions."""
        return F.floor(
            F.log(F.greatest(size, F.lit(1))) / math.log(1.001 / self.threshold)
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two signature sets meet the threshold, pruning by partition and length before intersecting."""
        is_candidate = (
            F.abs(self.partition(F.size(left)) - self.partition(F.size(right))) <= 1
        )
        return is_candidate & linking.are_similar(
            left, right, linking.as_threshold(self.threshold)
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``signatures``, their length ``partition`` and ``fingerprint`` (hex-encoded signatures)."""
        doc_signatures = select_texts(docs).select(
            "doc_id", self.signatures(F.col("text")).alias("signatures")
        )
        signatures = F.col("signatures")
        return doc_signatures.withColumns(
            {
                "partition": self.partition(F.size(signatures)),
                "fingerprint": as_hex(signatures),
            }
        )

    def compare(self, df: DataFrame, *other_columns: str) -> DataFrame:
        """Compare each row's ``text`` with the texts in its ``other_columns``.

        Adds ``fingerprint`` and, for each other column X, ``X_fingerprint``, ``near_X`` (:func:`jaccard_similarity`)
        and ``matches_X`` (whether it meets the threshold). Existing columns with these names are overwritten.
        """
        text_columns = ["text", *other_columns]
        signature_sets = [
            self.signatures(sanitize_text(name)).alias(f"set_{i}")
            for i, name in enumerate(text_columns)
        ]
        left = F.col("set_0")
        new_columns = {"fingerprint": as_hex(left)}
        for i, name in enumerate(other_columns, 1):
            right = F.col(f"set_{i}")
            new_columns[f"{name}_fingerprint"] = as_hex(right)
            new_columns[f"near_{name}"] = jaccard_similarity(left, right)
            new_columns[f"matches_{name}"] = self.matches(left, right)
        output_columns = {name: F.col("row")[name] for name in df.columns} | new_columns
        doc_signatures = df.select(F.struct("*").alias("row"), *signature_sets)
        return doc_signatures.select(
            *(column.alias(name) for name, column in output_columns.items())
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Compute the exact connected components of documents linked by matching fingerprints.

        Returns ``doc_id``, ``n_signatures``, ``component_id`` (minimum connected id) and ``kept`` (true for that id)
        for every row. Rows with an empty fingerprint or a null id are never linked.
        """
        threshold = linking.as_threshold(self.threshold)
        doc_signatures = select_keyed_texts(docs).select(
            "key", self.signatures(F.col("text")).alias("items")
        )
        doc_signatures = materialize(doc_signatures, "signatures")
        digest = F.unhex(F.md5(as_hex(F.col("items"))))
        sketches = doc_signatures.select(
            "key", F.size("items").cast("long").alias("size"), digest.alias("digest")
        )
        sketches = sketches.join(
            self._buckets(doc_signatures, threshold), "key", "left"
        )
        components = linking.link_sets(
            sketches,
            partial(linking.rows_of_nodes, doc_signatures),
            _link_tiles,
            threshold,
        )
        return components.select(
            "key.doc_id", F.col("size").alias("n_signatures"), "component_id", "kept"
        )

    def _buckets(self, doc_signatures: DataFrame, threshold: Fraction) -> DataFrame:
        """Index each set by only its rarest signatures (prefix filtering), in its length partition and the next.

        If two sets share no prefix signature, too few signatures remain for them to meet the threshold.
        """
        postings = doc_signatures.dropDuplicates(["key"]).select(
            "key", F.explode("items").alias("item")
        )
        postings_with_counts = postings.join(
            materialize(
                postings.groupBy("item").count().filter("count > 1"), "frequencies"
            ),
            "item",
            "left",
        )
        sorted_sets = postings_with_counts.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("count", "item"))).alias("items")
        )
        size = F.size("items").cast("long")
        min_overlap = F.ceil(size * threshold.numerator / threshold.denominator)
        prefix = F.slice("items", 1, (size - min_overlap + 1).cast("int"))
        shared_entries = F.filter(prefix, lambda entry: entry["count"].isNotNull())

        def build_bucket_keys(entry: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(entry["item"], self.partition(size) + offset)
                    for offset in (0, 1)
                )
            )

        return sorted_sets.select(
            "key",
            F.flatten(F.transform(shared_entries, build_bucket_keys)).alias("buckets"),
        )


def as_hex(signatures: Column) -> Column:
    """Encode signatures as one string, with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1. Two empty sets have similarity 1."""
    total_size = F.size(left) + F.size(right)
    similarity = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.try_divide(overlap, total_size - overlap),
    )
    return F.coalesce(similarity, F.lit(1.0))


def _link_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    probes = tiles.filter("probe").select(
        "tile", F.col("component").alias("a"), F.col("items").alias("ours")
    )
    members = tiles.select("tile", F.col("component").alias("b"), "items")
    is_match = (F.col("a") != F.col("b")) & linking.are_similar(
        F.col("ours"), F.col("items"), threshold
    )
    return probes.join(members, "tile").filter(is_match).select("a", "b")
