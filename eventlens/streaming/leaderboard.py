"""Streaming leaderboard of the most clicked banners.

Click counts are stored by content, so they are independent of the store labelling rules. The
leaderboard records its rules version and is rebuilt from the counts when that version changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from eventlens.functions.events import sum_columns
from eventlens.operators.rules import RuleMatcher
from eventlens.reports import banners
from eventlens.reports.activity import build_activity
from eventlens.sources import files
from eventlens.sources.schema import build_struct_type
from eventlens.sources.sinks import StagedWrite, Table
from eventlens.sources.updates import ChangeLog
from eventlens.sources.workspace import ScratchTable
from eventlens.streaming.runner import start

LEADERBOARD_TABLE = "live_top_banners"
LEADERBOARD_SCHEMA = build_struct_type(
    rank=LongType(), topic=StringType(), store=StringType(), clicks=LongType()
)
CLICKS_TABLE = "live_banner_clicks"
CLICKS_SCHEMA = build_struct_type(
    topic=StringType(), content=StringType(), events=LongType()
)


def _sum_clicks_by_content(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("topic", "content").agg(*sum_columns("events"))


class _LeaderboardWriter:
    def __init__(
        self, spark: SparkSession, root: str, rules: RuleMatcher, k: int
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._k = k
        self._clicks = ChangeLog(
            Table(spark, root, CLICKS_TABLE, CLICKS_SCHEMA), _sum_clicks_by_content
        )
        self._counted = self._clicks.journal()
        self._board = Table(spark, root, LEADERBOARD_TABLE, LEADERBOARD_SCHEMA)
        self._stamp = files.join(self._board.path, "_MADE_WITH")
        self._made_with = {"rules": rules.version("store"), "size": k}

    def _store(self, click_counts_df: DataFrame) -> None:
        StagedWrite(
            self._board, banners.build_leaderboard(click_counts_df, self._k)
        ).commit()
        files.write_json(self._spark, self._stamp, self._made_with)

    def follow_rules(self) -> None:
        """Rebuild the leaderboard unless a complete one exists for the current rules and size."""
        if files.read_json(self._spark, self._stamp) != self._made_with:
            self._store(
                banners.count_topic_store_clicks(
                    self._clicks.changes.read(), self._rules
                )
            )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's clicks and update the leaderboard.

        Counts only increase, so only the previous top k and the batch's topics need re-ranking.
        """
        clicks = banners.with_topic(banners.banner_clicks(build_activity(batch_df)))
        with ScratchTable(_sum_clicks_by_content(clicks), "clicks") as new_clicks_df:
            if str(batch_id) not in self._counted:
                self._clicks.record(str(batch_id), new_clicks_df)
            affected_df = self._clicks.changes.read().join(
                new_clicks_df, "topic", "semi"
            )
            top_affected_df = banners.build_leaderboard(
                banners.count_topic_store_clicks(affected_df, self._rules), self._k
            )
            candidates = (
                self._board.read()
                .unionByName(top_affected_df)
                .groupBy(*banners.TOPIC_STORE_KEY)
            )
            self._store(candidates.agg(F.max("clicks").alias("clicks")))


def stream_top_banners(
    events: DataFrame,
    rules: RuleMatcher,
    root: str,
    *,
    once: bool = False,
    k: int = banners.LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Maintain the top `k` (topic, store) pairs by clicks in `live_top_banners`.

    The stream can be restarted with different `rules` or `k`, which then also apply to past clicks.
    """
    leaderboard_writer = _LeaderboardWriter(events.sparkSession, root, rules, k)
    leaderboard_writer.follow_rules()
    return start(
        events.writeStream.foreachBatch(leaderboard_writer.add),
        root,
        LEADERBOARD_TABLE,
        once,
    )
