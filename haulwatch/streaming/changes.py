"""Change data feed that records every change made by the gold stream, so gold can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulwatch import schemas
from haulwatch.maintenance import MergeCounts
from haulwatch.operators import alerts
from haulwatch.operators.selection import max_time_subquery
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.workspace import cached


class ChangeFeed:
    """Upserts batches into the gold table and records the pre- and post-images of each merge."""

    def __init__(self, lake: Lakehouse):
        self._gold = lake.gold
        self._table = lake.feed("gold_changes", schemas.GOLD_CHANGES)

    def read(self, start_version: int = 1) -> DataFrame:
        """Read changes with `commit_version >= start_version`, without listing earlier files."""
        return self._table.read_batches(
            self._table.batch_ids()[max(start_version, 1) - 1 :]
        )

    def batch_keys(self) -> list[str]:
        """Return the keys of the merged batches in version order."""
        return [batch_id.partition("_")[2] for batch_id in self._table.batch_ids()]

    def merge(
        self, windows: DataFrame, batch_key: str, keep_newer: bool = False
    ) -> MergeCounts:
        """Upsert a batch into gold, using its latest `ingestion_time` as the merge timestamp.

        Changes are written to the feed first and then applied to gold. Retrying the same
        `batch_key` is therefore idempotent after a crash between the two writes or after both.
        """
        merge_time = max_time_subquery(windows, "ingestion_time")
        with cached(alerts.build_alert_updates(windows, merge_time)) as updates:
            counts = MergeCounts(*updates.agg(*alerts.status_counts()).first())
            if not counts.row_count:
                return counts
            merged_keys = self.batch_keys()
            version = len(merged_keys) + (merged_keys[-1:] != [batch_key])
            changes = alerts.compute_upsert_changes(
                self._gold.read(), updates, keep_newer
            )
            versioned_changes = changes.withColumn("commit_version", lit(version))
            self._table.append(versioned_changes, f"{version:012d}_{batch_key}")
        self._gold.replace(alerts.apply_changes(self._gold.read(), self.read(version)))
        return counts
