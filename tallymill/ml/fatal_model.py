"""A clustering model for labeled points that ranks clusters by their number of ``Fatal`` points."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import folders, report
from tallymill.functions.numeric import all_finite
from tallymill.ml.cluster_model import ClusterModel
from tallymill.ml.kmeans import PointCloud
from tallymill.operators.indexing import ValueIndex
from tallymill.sinks.files import write_files
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import FEATURES_2D
from tallymill.workspace import cached

FATAL = "Fatal"
CHOSEN_CLUSTERS = 2

_FEATURES = (*FEATURES_2D, "label_num")
_RANKING_SCHEMA = (
    "position int, chosen boolean, cluster int, points bigint, fatal_points bigint"
)


class RankedCluster(NamedTuple):
    position: int
    chosen: bool
    cluster: int
    points: int
    fatal_points: int


@dataclass(frozen=True)
class FatalModel:
    """A label index (``labels``), the ``clusters`` fitted on ``a``, ``b`` and that index, and their ``ranking``."""

    labels: ValueIndex
    clusters: ClusterModel
    ranking: list[RankedCluster]

    @classmethod
    def fit(cls, points_df: DataFrame, k: int) -> FatalModel:
        """Fit ``k`` clusters and rank them by Fatal count. The top two are chosen if they contain any Fatal points."""
        with cached(
            points_df.select(*FEATURES_2D, "label").filter(
                all_finite(FEATURES_2D) & (F.col("label") != "")
            )
        ) as labeled_df:
            label_index = ValueIndex.fit(labeled_df, "label")
            indexed_df = label_index.transform(labeled_df, "label", "label_num")
            report.preview("Points with their label index", indexed_df)
            with cached(
                indexed_df.select(
                    *_FEATURES, (F.col("label") == FATAL).alias("is_fatal")
                )
            ) as features_df:
                cluster_model = PointCloud.of(features_df, _FEATURES).fit_model(k)
                fatal_count = F.count_if("is_fatal").alias("fatal")
                counts = (
                    cluster_model.assign(features_df)
                    .groupBy("cluster")
                    .agg(F.count("*"), fatal_count)
                    .collect()
                )
        ranked = enumerate(sorted(counts, key=lambda row: (-row.fatal, row.cluster)), 1)
        ranking = [
            RankedCluster(rank, rank <= CHOSEN_CLUSTERS and row.fatal > 0, *row)
            for rank, row in ranked
        ]
        return cls(label_index, cluster_model, ranking)

    def score(self, points_df: DataFrame) -> DataFrame:
        """Add ``label_num``, the ``scaled`` point, its nearest ``center``, and that cluster's ``chosen`` flag.

        The last three are null unless the label was seen in training and both coordinates are finite.
        """
        assigned_df = self.clusters.assign(
            self.labels.transform(points_df, "label", "label_num"), keep_unusable=True
        )
        score_exprs = {
            "scaled": F.array(*self.clusters.scaling.scaled_columns),
            "center": F.array(*self.clusters.center_columns),
            "chosen": F.col("cluster").isin(
                [entry.cluster for entry in self.ranking if entry.chosen]
            ),
        }
        score_cols = (
            F.when(F.isnotnull("cluster"), expr).alias(name)
            for name, expr in score_exprs.items()
        )
        return assigned_df.select(*points_df.columns, "label_num", *score_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the labels, clusters and ranking as Parquet tables under ``path``, which must not exist."""
        folders.require_path_absent(spark, path)
        self.labels.save(f"{path}/labels")
        self.clusters.save(spark, f"{path}/clusters")
        write_files(
            from_records(spark, self.ranking, _RANKING_SCHEMA),
            f"{path}/ranking",
            "parquet",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FatalModel:
        """Load a model written by :meth:`save`."""
        rows = spark.read.schema(_RANKING_SCHEMA).parquet(f"{path}/ranking").collect()
        ranking = sorted(RankedCluster(*row) for row in rows)
        return cls(
            ValueIndex.load(spark, f"{path}/labels"),
            ClusterModel.load(spark, f"{path}/clusters"),
            ranking,
        )
