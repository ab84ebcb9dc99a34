"""Named query entry points for the journey analyses."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import REPORT_ZONE
from eventlens.journeys import attribution, checkout, crashes, paths, sessions
from eventlens.operators.rules import RuleMatcher
from eventlens.sources.tables import DataFolder, read_events


def sort_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all session starts with a global row number in timestamp order."""
    return sessions.sort_session_log(read_events(spark, data_dir))


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate searches, cart additions, orders and revenue per session."""
    return sessions.session_summaries(read_events(spark, data_dir))


def session_entry_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion to cart and order by app entry point."""
    return sessions.session_entry_conversion(read_events(spark, data_dir))


def checkout_funnel(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute the ordered funnel from item view to purchase, per platform."""
    return checkout.checkout_funnel(read_events(spark, data_dir), zone=zone)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart abandonment rate per item."""
    return checkout.cart_abandonment(read_events(spark, data_dir))


def crash_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, affected users and interrupted checkouts per platform and crash signature."""
    return crashes.crash_impact(read_events(spark, data_dir))


def banner_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders and revenue to the last banner that the buyer clicked within a day."""
    data = DataFolder(spark, data_dir)
    return attribution.banner_attribution(
        data.events(), RuleMatcher(data.content_rules())
    )


def placement_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each placement's clicks followed by a cart addition or an order."""
    return attribution.placement_conversion(read_events(spark, data_dir))


def search_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search-to-cart conversion rate per search source."""
    return attribution.search_source_conversion(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between event types, including exits."""
    return paths.event_transitions(read_events(spark, data_dir))


def search_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item views, refinements and abandoned searches per search term."""
    return paths.search_term_outcomes(read_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase probability within ten steps of each banner, placement and action."""
    return paths.purchase_reach_probability(read_events(spark, data_dir))


def placement_removal_effect(
    spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov removal effect."""
    return paths.placement_removal_effect(read_events(spark, data_dir), zone=zone)
