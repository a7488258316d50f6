"""A partitioned Parquet table with atomic commits.

Overwriting a partition with rows read from it would lose data in a crash. Instead, each change is
staged in an unused subdirectory (a slot) and committed by writing a small manifest that maps the
staged partitions to that slot. Slots are reused once they are no longer referenced, so storage
does not grow with the number of updates to a date. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.sources.files import Location
from tickflow.sources.tables import Table, create_empty_df

# Commits alternate between two manifests, so a crash mid-write leaves the previous version intact.
_MANIFEST_FILES = ("_even.json", "_odd.json")


class TableVersion(NamedTuple):
    """A committed table snapshot that maps each partition to its slot."""

    number: int
    change_id: str | None
    slots: dict[str, str]


@dataclass(frozen=True)
class VersionedTable:
    """A table updated in two steps: ``stage`` full replacement partitions, then ``commit`` them."""

    path: str
    schema: StructType
    partition_by: str

    def version(self, spark: SparkSession) -> TableVersion:
        """Return the latest committed version, or version 0 if there are no commits."""
        return self._versions(spark)[-1]

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to the given ``partitions``."""
        partition_paths = [
            f"{self.path}/{slot}/{self.partition_by}={partition}"
            for partition, slot in self.version(spark).slots.items()
            if partitions is None or partition in partitions
        ]
        if not partition_paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(self.schema.names)

    def stage(self, df: DataFrame) -> Table:
        """Write ``df`` to a slot that neither the current nor the previous version references.

        Rows are first rebalanced by the partition column, so a small partition is a single file.
        """
        versions = self._versions(df.sparkSession)
        used_slots = {slot for version in versions for slot in version.slots.values()}
        slot = next(
            name for index in count() if (name := f"slot={index}") not in used_slots
        )
        staged = Table(f"{self.path}/{slot}", self.schema, self.partition_by)
        staged.overwrite(df.hint("rebalance", self.partition_by))
        return staged

    def commit(
        self,
        spark: SparkSession,
        staged: Table,
        change_id: str,
        replaced: Collection[str] = (),
    ) -> None:
        """Commit the ``staged`` partitions and drop any in ``replaced`` that were not staged."""
        current_version = self.version(spark)
        slots = {
            partition: slot
            for partition, slot in current_version.slots.items()
            if partition not in replaced
        }
        slots |= dict.fromkeys(staged.partitions(spark), staged.path.rpartition("/")[2])
        new_version = TableVersion(current_version.number + 1, change_id, slots)
        manifest = Location(
            spark, f"{self.path}/{_MANIFEST_FILES[new_version.number % 2]}"
        )
        manifest.write_text(json.dumps(new_version._asdict()))

    def _versions(self, spark: SparkSession) -> list[TableVersion]:
        """Return the readable versions, oldest first, skipping truncated manifests."""
        versions = [TableVersion(0, None, {})]
        for name in _MANIFEST_FILES:
            manifest = Location(spark, f"{self.path}/{name}")
            if manifest.exists():
                with suppress(json.JSONDecodeError):
                    versions.append(TableVersion(**json.loads(manifest.read_text())))
        return sorted(versions)
