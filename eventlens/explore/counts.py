"""Exploratory aggregations over the full event log: counts, totals, shares and ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit

from eventlens.functions.dates import REPORT_ZONE, event_day
from eventlens.functions.events import (
    has_event_name,
    all_not_null,
    revenue,
    sum_columns,
)
from eventlens.operators import baselines, crosstabs, ranking
from eventlens.operators.rules import RuleMatcher
from eventlens.presets import WINDOW
from eventlens.reports import (
    banners,
    marketing,
    operations,
    purchases,
    search,
    sessions,
)
from eventlens.reports.activity import build_activity
from eventlens.sources import statements
from eventlens.sources.tables import DataFolder, read_events
from eventlens.sources.window import ShardWindow
from eventlens.vocabulary import (
    CHECKOUT_PROGRESS,
    MAIN_PLATFORMS,
    PURCHASE,
    SESSION_START,
    SHOPPING_EVENTS,
    TIMESTAMP_COL,
    UI_OPERATION,
    USER_COL,
    VIEW_ITEM,
)

SESSIONS_BY_PLATFORM_SQL = """
    SELECT platform, count(*) AS sessions
    FROM app_events
    WHERE event_name = :name AND shard_date BETWEEN :start AND :end
    GROUP BY platform
"""


def _read_activity(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    return build_activity(read_events(spark, data_dir), zone=zone)


def _pivot_by_platform(df: DataFrame, index_col: str) -> DataFrame:
    platform = col("platform")
    conditions = {name.lower(): platform == name for name in MAIN_PLATFORMS}
    conditions["other"] = ~platform.isin(*MAIN_PLATFORMS)
    return crosstabs.pivot_counts(
        df.filter(all_not_null("platform")), index_col, conditions
    )


def run_sql(
    spark: SparkSession, data_dir: str, window: ShardWindow = WINDOW
) -> DataFrame:
    """Count sessions by platform within the window, using SQL with named parameters."""
    parameters = {"name": SESSION_START, "start": window.start, "end": window.end}
    return statements.run_event_sql(
        read_events(spark, data_dir), SESSIONS_BY_PLATFORM_SQL, parameters
    )


def sessions_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts by platform, including those with a null platform."""
    session_starts = read_events(spark, data_dir).filter(has_event_name(SESSION_START))
    return session_starts.groupBy("platform").agg(count("*").alias("sessions"))


def daily_counts(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Count session starts per local date, in total and with a non-null user ID."""
    session_starts = read_events(spark, data_dir).filter(
        has_event_name(SESSION_START) & all_not_null(TIMESTAMP_COL)
    )
    by_date = session_starts.groupBy(event_day(zone).alias("date"))
    return by_date.agg(
        count("*").alias("session_starts"), count(USER_COL).alias("with_user")
    )


def align_daily_series(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return daily session and new-user counts, with 0 for days without new users."""
    return sessions.sessions_per_day(
        sessions.aggregate_sessions(_read_activity(spark, data_dir, zone))
    )


def skip_leading_days(
    spark: SparkSession,
    data_dir: str,
    days: int = sessions.WARM_UP_DAYS,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Return daily session counts, excluding the first `days` observed dates."""
    return ranking.skip_leading_days(daily_counts(spark, data_dir, zone), days)


def daily_revenue(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Sum revenue for each local date with at least one purchase."""
    orders = read_events(spark, data_dir).filter(
        has_event_name(PURCHASE) & all_not_null(TIMESTAMP_COL)
    )
    return orders.groupBy(event_day(zone).alias("date")).agg(revenue().alias("revenue"))


def join_daily_revenue(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return orders, sessions and revenue for each local date with an order or a session."""
    return purchases.compute_daily_totals(_read_activity(spark, data_dir, zone))


def daily_event_crosstab(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Pivot counts of the seven shopping events by local date, flagging dates that have them all."""
    shopping_events = _read_activity(spark, data_dir, zone).filter(
        has_event_name(*SHOPPING_EVENTS)
    )
    pivoted = crosstabs.pivot_counts(
        shopping_events,
        "date",
        {name: has_event_name(name) for name in SHOPPING_EVENTS},
    )
    return pivoted.withColumn("complete", least(*SHOPPING_EVENTS) > 0)


def days_with_all_events(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return local dates with both a session and a purchase, as required for a conversion rate."""
    daily_totals = purchases.daily_purchases(_read_activity(spark, data_dir, zone))
    return daily_totals.select("date", "orders", "sessions")


def event_platform_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate event names by platform, with row totals and a row of column totals."""
    pivoted = _pivot_by_platform(
        read_events(spark, data_dir).filter(all_not_null("event_date")), "event_name"
    )
    pivoted = crosstabs.with_row_totals(pivoted, pivoted.columns[1:])
    count_cols = pivoted.columns[1:]
    detail_rows = pivoted.select(
        "event_name", lit(False).alias("is_total"), *count_cols
    )
    totals = crosstabs.column_totals(pivoted, count_cols)
    return crosstabs.append_labelled_rows(
        detail_rows, totals, event_name="all", is_total=True
    )


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot home-page click counts to one row per placement category and one column per platform."""
    return _pivot_by_platform(
        marketing.home_clicks(_read_activity(spark, data_dir)), "category"
    )


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each placement category's clicks across all platforms."""
    pivoted = pivot_counts(spark, data_dir)
    return crosstabs.with_row_totals(pivoted, pivoted.columns[1:]).select(
        "category", "total"
    )


def append_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a row of session-start counts to the pivoted home-page click counts."""
    session_counts = _pivot_by_platform(
        read_events(spark, data_dir).filter(has_event_name(SESSION_START)), "event_name"
    )
    click_counts = pivot_counts(spark, data_dir)
    return crosstabs.append_labelled_rows(
        click_counts, session_counts.drop("event_name"), category=SESSION_START
    )


def percent_of_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each placement category's clicks as a percentage of all sessions in the log."""
    return marketing.clicks_per_session(
        marketing.count_by_category(_read_activity(spark, data_dir))
    )


def select_metrics(
    spark: SparkSession,
    data_dir: str,
    key: str = "event_name",
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (VIEW_ITEM, CHECKOUT_PROGRESS),
) -> DataFrame:
    """Filter shopping event counts by platform, defaulting to the operations report's metrics."""
    counts = operations.count_actions(
        _read_activity(spark, data_dir), actions=SHOPPING_EVENTS
    )
    return crosstabs.select_metrics(counts, key, include, exclude)


def rate_per_group_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-session rates by platform for all shopping events, even those the report omits."""
    counts = operations.count_actions(
        _read_activity(spark, data_dir), actions=SHOPPING_EVENTS
    )
    return operations.actions_per_session(counts)


def _tagged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.count_searches(
        _read_activity(spark, data_dir).filter(has_event_name(UI_OPERATION))
    )


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each platform's tagged searches across all input methods."""
    return (
        _tagged_searches(spark, data_dir)
        .groupBy("platform")
        .agg(*sum_columns("searches"))
    )


def share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input method's share of its platform's tagged searches."""
    share = baselines.share_within_group("searches", ["platform"])
    return _tagged_searches(spark, data_dir).withColumn("share", share)


def residual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by platform and input method, assigning the untagged remainder to keyboard."""
    return search.with_keyboard_remainder(
        search.count_searches(_read_activity(spark, data_dir))
    )


def rank_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank input methods by search count within each platform."""
    source_counts = residual_count(spark, data_dir)
    return ranking.rank_within_group(
        source_counts, ["platform"], "searches", ties=["source"]
    )


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count banner clicks by topic and store."""
    matcher = RuleMatcher(DataFolder(spark, data_dir).content_rules())
    return banners.count_topic_store_clicks(
        banners.banner_clicks(_read_activity(spark, data_dir)), matcher
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort banner (topic, store) pairs by click count, ascending."""
    return count_by_keys(spark, data_dir).orderBy("clicks", *banners.TOPIC_STORE_KEY)


def top_k(
    spark: SparkSession, data_dir: str, k: int = banners.LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `k` banner (topic, store) pairs by all-time click count."""
    return banners.build_leaderboard(count_by_keys(spark, data_dir), k)
