"""Exactly-once table updates that survive job interruptions.

File writes are not atomic, so an interrupted job could lose rows or apply a change twice. New rows
are therefore written to a staging folder first. Applying the staged rows is idempotent, and a
journal records which steps have completed. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlens.sources import files
from eventlens.sources.sinks import Table

DONE_SUFFIX = ".done"
COMPACTED_SUFFIX = " compacted"

# Compact a change log partition once it exceeds its size-based file count by more than SPARE_FILES.
SPARE_FILES = 32
BYTES_PER_FILE = 16 << 20


@dataclass(frozen=True)
class StepJournal:
    """A journal of a job's completed steps, stored as one empty marker file per step."""

    spark: SparkSession
    folder: str

    def _marker(self, step: str) -> str:
        return files.join(self.folder, quote(step, safe="") + DONE_SUFFIX)

    def __contains__(self, step: str) -> bool:
        return files.exists(self.spark, self._marker(step))

    def record(self, step: str) -> None:
        """Mark the step as completed."""
        files.write_text(self.spark, self._marker(step))

    def steps(self) -> list[str]:
        """List all completed steps."""
        names = files.list_names(self.spark, self.folder)
        return [
            unquote(name.removesuffix(DONE_SUFFIX))
            for name in names
            if name.endswith(DONE_SUFFIX)
        ]


class TableUpdater:
    """Applies named changes to a table, completing any interrupted change on initialization."""

    def __init__(self, table: Table) -> None:
        folder = files.join(table.root, "_updates", table.name)
        self.table = table
        self.journal = StepJournal(table.spark, files.join(folder, "journal"))
        self._staged = Table(
            table.spark, folder, "staged", table.schema, rebalance=table.rebalance
        )
        self._change = files.join(self._staged.path, "_CHANGE")
        self._finish_staged_change()

    def apply(
        self, step: str, df: DataFrame, partitions: Iterable[object] = ()
    ) -> None:
        """Overwrite the given partitions with `df`, or the whole table if it is unpartitioned."""
        self._staged.overwrite(df)
        self._commit({"step": step, "partitions": [str(value) for value in partitions]})

    def append(self, step: str, df: DataFrame) -> list[str]:
        """Append `df` by moving staged files without rewriting them. Return the affected partitions."""
        staging_table = replace(self._staged, partition_by=self.table.partition_by)
        staging_table.overwrite(df)
        partitions = staging_table.partitions()
        self._commit({"step": step, "append": True})
        return partitions

    def _commit(self, change: dict) -> None:
        files.write_json(self.table.spark, self._change, change)
        self._finish_staged_change()

    def _finish_staged_change(self) -> None:
        spark = self.table.spark
        change = files.read_json(spark, self._change)
        if not change or change["step"] in self.journal:
            return
        if change.get("append"):
            files.move_data_files(spark, self._staged.path, self.table.path)
        elif self.table.partition_by:
            self.table.replace_partitions(self._staged.read(), change["partitions"])
        else:
            self.table.overwrite(self._staged.read())
        self.journal.record(change["step"])


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table to which each step appends only its changes.

    `merge` must preserve the schema and return rows that can be merged again, because compaction
    simply replaces a partition's changes with its merged rows.
    """

    changes: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current rows by merging all changes."""
        return self.merge(self.changes.read())

    def journal(self) -> StepJournal:
        """Complete any interrupted step and return the journal. Only the writer should call this."""
        return TableUpdater(self.changes).journal

    def record(self, step: str, changes: DataFrame) -> None:
        """Append a new step's changes, then compact affected partitions that have too many files.

        The file limit scales with partition size, so the amortized compaction cost per step does
        not grow with the table.
        """
        table = self.changes
        updater = TableUpdater(self.changes)
        partitions = updater.append(step, changes)
        if not table.partition_by:
            if self._is_crowded(table.path):
                updater.apply(step + COMPACTED_SUFFIX, self.read().hint("rebalance"))
        elif to_compact := [
            part for part in partitions if self._is_crowded(table.partition_path(part))
        ]:
            df = table.read().filter(
                col(table.partition_by).cast("string").isin(to_compact)
            )
            updater.apply(step + COMPACTED_SUFFIX, self.merge(df), to_compact)

    def _is_crowded(self, folder: str) -> bool:
        file_count, total_bytes = files.get_file_count_and_size(
            self.changes.spark, folder
        )
        return file_count > SPARE_FILES + total_bytes // BYTES_PER_FILE
