"""An interpretable quality classifier based on a small rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every path from a root is a rule: a conjunction of
thresholds. Lasso logistic regression shrinks most rule weights to zero, and the remaining rules compile into
one column expression, so scoring is a plain projection inside the JVM, without a shuffle or a broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.labelled import sample_labelled_docs, sample_order
from tallymill.llm.lasso import fit_lasso
from tallymill.llm.model_files import load_part, save_part
from tallymill.llm.tables import select_texts
from tallymill.llm.text_statistics import with_statistics
from tallymill.workspace import cached, materialize

# Matches a branch in Spark ML's toDebugString output, where indentation indicates depth.
_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as ``intercept`` plus the weights of the matching ``rules`` (SQL predicates)."""

    intercept: float
    rules: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = 20_000,
        n_trees: int = 24,
        max_depth: int = 3,
        penalty: float = 0.005,
    ) -> RuleEnsemble:
        """Fit on a sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels[label_column]``.

        A higher lasso ``penalty`` selects fewer rules. Unless both classes are present, the model has no rules and
        every score is the smoothed positive rate, which is 0.5 if there are no examples.
        """
        sample = with_statistics(
            sample_labelled_docs(docs, labels, label_column, max_examples),
            "doc_id",
            "label",
        )
        # Sort deterministically so the forest's random sampling doesn't depend on how the corpus is partitioned.
        sorted_sample = (
            materialize(sample, "examples").orderBy(*sample_order()).limit(max_examples)
        )
        with cached(sorted_sample) as examples:
            n_positive, n_negative = examples.agg(
                *(F.count_if(F.col("label") == label) for label in (1, 0))
            ).first()
            rules = (
                _generate_candidate_rules(
                    examples, sample.columns[2:], n_trees, max_depth
                )
                if n_positive and n_negative
                else []
            )
            if not rules:
                return cls(math.log((n_positive + 1) / (n_negative + 1)), {})
            intercept, *weights = fit_lasso(
                *_count_rule_combinations(examples, rules), penalty
            ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self) -> Column:
        """Build the score expression over the columns of :func:`with_statistics`."""
        terms = [f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-F.expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 that depends only on the full, untruncated text.

        Null text is scored as empty text, whose statistics are all 0. Each input row produces one output row, even
        with a null or duplicate ``doc_id``. Empty input produces empty output. ``docs`` may be a streaming DataFrame.
        """
        return with_statistics(select_texts(docs), "doc_id").select(
            "doc_id", self.probability().alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each ``rule`` and ``weight`` as Parquet to a new directory at ``path``, with the intercept first."""
        save_part(
            spark,
            path,
            rule=["true", *self.rules],
            weight=[self.intercept, *self.rules.values()],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        """Load a model written by :meth:`save`. Its rules are executed as SQL, so only load from trusted paths."""
        model_data = load_part(spark, path).to_pydict()
        return cls(
            model_data["weight"][0],
            dict(zip(model_data["rule"][1:], model_data["weight"][1:])),
        )


def _generate_candidate_rules(
    examples: DataFrame, statistics: Sequence[str], n_trees: int, max_depth: int
) -> list[str]:
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, seed=1
    )
    forest = classifier.fit(
        examples.select(
            "label", array_to_vector(F.array(*statistics)).alias("features")
        )
    )
    return sorted(
        set(_parse_tree_paths(forest.toDebugString, statistics)),
        key=lambda rule: (rule.count(" AND "), rule),
    )


def _count_rule_combinations(
    examples: DataFrame, rules: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each observed combination of matching rules with its positive and total example counts."""
    rule_mask = F.expr(
        "concat({})".format(", ".join(f"if({rule}, '1', '0')" for rule in rules))
    )
    combinations, positive_counts, total_counts = zip(
        *sorted(examples.groupBy(rule_mask).agg(F.sum("label"), F.count("*")).collect())
    )
    rule_matrix = np.frombuffer("".join(combinations).encode(), np.uint8).reshape(
        -1, len(rules)
    ) == ord("1")
    return rule_matrix.astype(float), np.array(positive_counts), np.array(total_counts)


def _parse_tree_paths(debug_string: str, statistics: Sequence[str]) -> Iterator[str]:
    """Yield the conditions on the path to each node, joined by AND."""
    path: dict[int, str] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = f"{statistics[int(feature)]} {comparison} {threshold}D"
        yield " AND ".join(sorted(path.values()))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a chain of hundreds of additions is too deep for the planner."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
