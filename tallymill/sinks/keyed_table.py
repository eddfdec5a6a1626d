"""A Parquet table with one row per key and exactly-once upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill import folders
from tallymill.operators.broadcasting import split_by_key_bitmap
from tallymill.sinks.batch_log import write_atomically
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import INT, columns, concat_schemas

_VERSION_COLUMN = "merged_in_version"

# A version is too large to compact when it is at least this many times the total size of all later versions.
_COMPACTION_SIZE_RATIO = 2


def newest(column: str) -> Column:
    """Last-write-wins merge rule: keep the value from the latest delivery."""
    return F.max_by(column, _VERSION_COLUMN)


class _Version(NamedTuple):
    """A parsed version directory name, such as ``00000012-changes-march``.

    ``kind`` indicates which merges the directory contains: all merges so far (``whole``), a single merge
    (``changes``), or all merges since a given version (``since9``).
    """

    number: str
    kind: str
    delivery: str

    @classmethod
    def covering(
        cls, start_version: int, end_version: int, delivery_id: str
    ) -> _Version:
        kind = (
            "whole"
            if start_version == 0
            else "changes" if start_version == end_version else f"since{start_version}"
        )
        return cls(f"{end_version:08d}", kind, delivery_id)

    @property
    def first(self) -> int:
        return int(
            {"whole": 0, "changes": self.number}.get(
                self.kind, self.kind.removeprefix("since")
            )
        )

    @property
    def folder(self) -> str:
        return "-".join(self)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path``, keyed by all columns that have no merge rule in ``rules``.

    A merge rule is an aggregate function that combines an incoming value with the stored one: ``F.sum``,
    ``F.min``, ``F.max`` or :func:`newest`.

    Each merge writes one new directory, named after its delivery ID, and modifies no others. The data and
    its commit record therefore appear atomically, and an interrupted merge leaves the table unchanged.
    A merge writes only the changed keys as a delta, which :meth:`read` applies. Once ``max_pending`` deltas
    accumulate, the next merge compacts them, skipping versions much larger than all later ones combined.
    The full table is thus rewritten only when the deltas reach a comparable size. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rules: Mapping[str, Callable[[str], Column]]
    max_pending: int = 8

    def merge(self, updates_df: DataFrame, delivery_id: str | int) -> bool:
        """Upsert ``updates_df``, which must have one row per key.

        If ``delivery_id`` has already been merged, do nothing and return False.
        """
        encoded_id = quote(str(delivery_id), safe="")
        versions = self._versions()
        if any(version.delivery == encoded_id for version in versions):
            return False
        next_number = int(versions[-1].number) + 1 if versions else 0
        active_versions = _get_active_versions(versions)
        df = updates_df.select(*self.schema.names).withColumn(
            _VERSION_COLUMN, F.lit(next_number)
        )
        to_compact = (
            self._of_like_size(active_versions)
            if len(active_versions) > self.max_pending
            else []
        )
        if to_compact:
            df = self._fold(self._scan(to_compact).unionByName(df)).withColumn(
                _VERSION_COLUMN, F.lit(next_number)
            )
        version = _Version.covering(
            to_compact[0].first if to_compact else next_number, next_number, encoded_id
        )
        write_atomically(df, self.path, version.folder)
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later merges don't affect the returned DataFrame.

        When the deltas are small relative to the base version, unchanged keys are not shuffled.
        """
        active_versions = _get_active_versions(self._versions())
        if not active_versions:
            return from_records(self.spark, [], self.schema)
        base, *deltas = active_versions
        if not deltas:
            return self._scan(active_versions).drop(_VERSION_COLUMN)
        if self._bytes(base) < _COMPACTION_SIZE_RATIO * sum(map(self._bytes, deltas)):
            return self._fold(self._scan(active_versions))
        matched_df, unmatched_df = split_by_key_bitmap(
            self._scan([base]), self._scan(deltas), self._keys
        )
        return unmatched_df.drop(_VERSION_COLUMN).unionByName(
            self._fold(matched_df.unionByName(self._scan(deltas)))
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction. They may be emptied, but not deleted or renamed."""
        versions = self._versions()
        active_versions = _get_active_versions(versions)
        return [
            f"{self.path}/{version.folder}"
            for version in versions
            if version not in active_versions
        ]

    @property
    def _keys(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.rules]

    def _versions(self) -> list[_Version]:
        return [
            _Version(*name.split("-", 2))
            for name in folders.children(self.spark, self.path)
        ]

    def _bytes(self, version: _Version) -> int:
        return folders.size(self.spark, f"{self.path}/{version.folder}")

    def _of_like_size(self, active_versions: list[_Version]) -> list[_Version]:
        """Select the versions to compact: all from the first one below the size ratio, or else just the latest."""
        sizes = list(map(self._bytes, active_versions))
        start_indices = (
            i
            for i, size in enumerate(sizes)
            if size < _COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
        )
        return active_versions[next(start_indices, -1) :]

    def _scan(self, versions: list[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            concat_schemas(self.schema, columns(**{_VERSION_COLUMN: INT}))
        )
        return reader.parquet(
            *(f"{self.path}/{version.folder}" for version in versions)
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self._keys).agg(
            *(rule(name).alias(name) for name, rule in self.rules.items())
        )
        return merged_df.select(*self.schema.names)


def _get_active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the versions not superseded by compaction. The first is a full snapshot."""
    active_versions = []
    for version in reversed(versions):
        if not active_versions or int(version.number) < active_versions[-1].first:
            active_versions.append(version)
    return active_versions[::-1]
