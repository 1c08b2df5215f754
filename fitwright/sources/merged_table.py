"""A merge-on-read Parquet table that upserts batches and keeps the latest row per key."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fitwright.operators.ordering import latest_per_key
from fitwright.sources.files import find_paths, publish_text, read_text
from fitwright.sources.small_tables import to_struct_type, create_local_df

# Compact a directory once newer rows reach this fraction of its row count.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class MergedTable:
    """A table deduplicated by `keys`, keeping the row with the highest `recency` values.

    Each merge writes its batch to a new directory, and rows are deduplicated on read. Older
    directories are compacted into it as long as they are not much larger than the accumulated rows.
    Each directory is therefore at most half the size of the previous one, and write amplification
    is logarithmic.

    A merge commits by writing a small versioned manifest of the live directories. Files are
    immutable, so an interrupted merge leaves the previous version readable. Concurrent writers are
    not supported. Manifests must be retained; `superseded_folders` may be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    recency: Sequence[str]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        directories = list(self._live_folders(self._version()))
        rows = self._read_folders(directories)
        return (
            latest_per_key(rows, self.keys, self.recency)
            if len(directories) > 1
            else rows
        )

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the merge of this batch has completed."""
        return bool(find_paths(self.spark, self._receipt(batch_id)))

    def merge(self, rows: DataFrame, batch_id: str) -> None:
        """Upsert a batch, keeping the latest row per key. Skips batches that are already merged."""
        if self.has_merged(batch_id):
            return
        rows = rows.select(to_struct_type(self.schema).names)
        version = self._version()
        if n_rows := rows.count():
            live_dirs = self._live_folders(version)
            dirs_to_compact = []
            while (
                live_dirs
                and n_rows
                >= COMPACTION_RATIO * live_dirs[latest_dir := next(reversed(live_dirs))]
            ):
                n_rows += live_dirs.pop(latest_dir)
                dirs_to_compact.append(latest_dir)
            merged_df = rows.unionByName(self._read_folders(dirs_to_compact))
            new_dir = f"merge-{version + 1:09d}-{uuid4().hex[:12]}"
            latest_per_key(merged_df, self.keys, self.recency).write.parquet(
                f"{self.path}/{new_dir}"
            )
            live_dirs[new_dir] = self._read_folders([new_dir]).count()
            publish_text(
                self.spark,
                self._manifest(version + 1),
                json.dumps(list(live_dirs.items())),
            )
        # A failure before this marker is written is safe: retrying the merge is idempotent.
        publish_text(self.spark, self._receipt(batch_id), batch_id)

    def superseded_folders(self) -> list[str]:
        """List directories that no new reader will use. Deletion is left to a retention policy."""
        version = self._version()
        live_dirs = self._live_folders(version)
        uncommitted_prefix = f"merge-{version + 1:09d}"
        return [
            path
            for path in find_paths(self.spark, f"{self.path}/merge-*")
            if (name := path.rpartition("/")[2]) < uncommitted_prefix
            and name not in live_dirs
        ]

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version:09d}.json"

    def _receipt(self, batch_id: str) -> str:
        return f"{self.path}/receipts/{delivery_tag(batch_id)}"

    def _version(self) -> int:
        """Find the latest manifest version by exponential search, avoiding a directory listing."""

        def is_manifest_missing(version: int) -> bool:
            return not find_paths(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_manifest_missing)

    def _live_folders(self, version: int) -> dict[str, int]:
        """Return the row count of each directory in this version, oldest first."""
        return (
            dict(json.loads(read_text(self.spark, self._manifest(version))))
            if version
            else {}
        )

    def _read_folders(self, directories: list[str]) -> DataFrame:
        if not directories:
            return create_local_df(self.spark, [], self.schema)
        paths = (f"{self.path}/{directory}" for directory in directories)
        return self.spark.read.schema(self.schema).parquet(*paths)


def delivery_tag(batch_id: str) -> str:
    """Return a short, path-safe hash of a batch ID."""
    return sha256(batch_id.encode()).hexdigest()[:16]
