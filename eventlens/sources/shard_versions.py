"""Change detection for the shards of a log between job runs.

A shard's version is a digest of its file names, sizes and modification times, so changes are
detected without reading rows, however late they arrive. A log not stored by shard needs a full scan.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from eventlens.functions.labels import parse_shard_key
from eventlens.sources import files

ShardVersions = Mapping[date, str]

# Captures the date from the last folder in a path named like shard_date=2024-03-08 or events_20240308.
SHARD_FOLDER_PATTERN = r".*/(?:shard_date=|events_)([0-9]{4}-?[0-9]{2}-?[0-9]{2})/"


def _compute_shard_digests(
    df: DataFrame, shard: Column, row_hash: Column
) -> dict[date, str]:
    digest = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28)")))
    return dict(
        df.groupBy(shard.alias("shard")).agg(digest.alias("digest")).dropna().collect()
    )


def list_shard_versions(spark: SparkSession, folders: Sequence[str]) -> ShardVersions:
    """Return the version of each non-empty shard folder."""
    if not folders:
        return {}
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(folders))
    )
    shard = parse_shard_key(
        replace(regexp_extract("path", SHARD_FOLDER_PATTERN, 1), lit("-"))
    )
    file_name = substring_index("path", "/", -1)
    return _compute_shard_digests(
        files_df, shard, xxhash64(file_name, "length", "modificationTime")
    )


def in_shards(shards: Iterable[date]) -> Column:
    """Return a predicate matching rows in the given shards."""
    return col("shard_date").isin(sorted(shards))


@dataclass(frozen=True)
class ShardedLog:
    """A log's rows and, if it is stored by shard, the `listing` of its shard versions."""

    rows: DataFrame
    listing: ShardVersions | None = None

    def versions(self) -> ShardVersions:
        """Return the listed versions, falling back to a digest of each shard's rows."""
        if self.listing is not None:
            return self.listing
        return _compute_shard_digests(
            self.rows, col("shard_date"), xxhash64(to_json(struct("*")))
        )


@dataclass(frozen=True)
class ShardStateStore:
    """Per-shard state persisted by the job that maintains the table `name` under `root`."""

    spark: SparkSession
    root: str
    name: str

    @property
    def _path(self) -> str:
        return files.join(self.root, "_shards", f"{self.name}.json")

    def read(self) -> dict:
        """Return the state by shard, or an empty dict if the state file is missing or truncated."""
        states = files.read_json(self.spark, self._path) or {}
        return {date.fromisoformat(shard): state for shard, state in states.items()}

    def write(self, states: Mapping[date, object]) -> None:
        """Overwrite the state of all shards."""
        files.write_json(
            self.spark, self._path, {str(day): state for day, state in states.items()}
        )

    @contextmanager
    def catching_up(
        self, versions: ShardVersions, also: Iterable[date] = ()
    ) -> Iterator[set[date]]:
        """Yield the new, changed and deleted shards plus `also`, then save `versions` on success.

        Until then these shards are marked as changed, so an interrupted job rewrites them on retry.
        """
        saved_versions = self.read()
        stale_shards = {
            shard
            for shard in {*saved_versions, *versions}
            if saved_versions.get(shard) != versions.get(shard)
        }
        stale_shards.update(also)
        self.write(saved_versions | dict.fromkeys(stale_shards, "being written"))
        yield stale_shards
        self.write(versions)
