"""Attribution of add-to-cart events and orders to preceding clicks and searches.

Each job needs only the nearest earlier or later event of a given type, so it uses an as-of lookup
over the user's timeline. This avoids joining clicks to orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_subtract,
    when,
)

from eventlens.functions.content import (
    KEYBOARD,
    NO_TOPIC,
    SEARCH_RULES,
    banner_topic,
    is_banner_click,
    is_search_tag,
    marketing_category,
)
from eventlens.functions.dates import DAY, MINUTE
from eventlens.functions.events import (
    count_events_named,
    has_event_name,
    order_amount,
    all_not_null,
    sum_columns,
)
from eventlens.functions.numbers import zero_if_null, sum_if
from eventlens.functions.params import content
from eventlens.operators.projection import with_column_no_pushdown
from eventlens.operators.rules import RuleMatcher
from eventlens.operators.timeline import (
    AsOfLookup,
    RunningAggregate,
    lookup_as_of_times,
    compute_running_aggregates,
)
from eventlens.reports.banners import TOPIC_STORE_KEY, with_store
from eventlens.sources.workspace import materialize
from eventlens.vocabulary import (
    ADD_TO_CART,
    BANNER_CLICK,
    HOME_CLICKS,
    PURCHASE,
    SEARCH,
    TIMESTAMP_COL,
    UI_OPERATION,
    USER_COL,
)


def _clicks_and_orders(events: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Return all orders, plus the banner clicks eligible for attribution with their topic and store.

    Orders without a timestamp get a null user. Eligible clicks always have a user, so none match.
    """
    content_col = col("content")
    click_content = when(
        has_event_name(BANNER_CLICK) & all_not_null(USER_COL, TIMESTAMP_COL), content()
    )
    eligible_events = (
        with_column_no_pushdown(
            events.filter(has_event_name(BANNER_CLICK, PURCHASE)),
            "content",
            click_content,
        )
        .withColumn("topic", banner_topic(content_col))
        .filter(
            has_event_name(PURCHASE)
            | (is_banner_click(content_col) & (col("topic") != NO_TOPIC))
        )
    )
    return with_store(eligible_events, rules).select(
        when(all_not_null(TIMESTAMP_COL), col(USER_COL)).alias(USER_COL),
        zero_if_null(TIMESTAMP_COL).alias(TIMESTAMP_COL),
        "event_name",
        *TOPIC_STORE_KEY,
        order_amount().alias("amount"),
    )


def banner_attribution(
    events: DataFrame, rules: RuleMatcher, lookback_micros: int = DAY
) -> DataFrame:
    """Attribute each order to the buyer's last banner click at most `lookback_micros` earlier.

    Timestamp ties are broken by ascending topic, then store. Orders with no matching click, no user
    or no timestamp are reported under a null topic and store.
    """
    latest_first_key = struct(
        bitwise_not(TIMESTAMP_COL), TIMESTAMP_COL, *TOPIC_STORE_KEY
    )
    timeline = compute_running_aggregates(
        materialize(_clicks_and_orders(events, rules), "touches"),
        [USER_COL],
        TIMESTAMP_COL,
        {
            "click": RunningAggregate(
                F.min, when(has_event_name(BANNER_CLICK), latest_first_key)
            )
        },
        measures=[count_events_named(PURCHASE).alias("orders"), *sum_columns("amount")],
    )
    attributed_click = when(
        try_subtract(TIMESTAMP_COL, col("click")[TIMESTAMP_COL]) <= lookback_micros,
        col("click"),
    )
    return (
        timeline.filter(col("orders") > 0)
        .groupBy(*(attributed_click[field].alias(field) for field in TOPIC_STORE_KEY))
        .agg(*sum_columns("orders"), zero_if_null(F.sum("amount")).alias("revenue"))
    )


def placement_conversion(
    events: DataFrame, lookahead_micros: int = 30 * MINUTE
) -> DataFrame:
    """Count clicks with a cart or order within `lookahead_micros`, by placement category and platform."""
    event_by_outcome = {"carted": ADD_TO_CART, "ordered": PURCHASE}
    eligible_events = events.filter(
        has_event_name(*HOME_CLICKS, *event_by_outcome.values())
        & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    category = when(all_not_null("platform"), marketing_category(col("content")))
    timeline = lookup_as_of_times(
        with_column_no_pushdown(eligible_events, "content", content()).withColumn(
            "category", category
        ),
        [USER_COL],
        TIMESTAMP_COL,
        {
            outcome: AsOfLookup(has_event_name(name), lookahead_micros, ahead=True)
            for outcome, name in event_by_outcome.items()
        },
        by=["category", "platform"],
        measures=[count("*").alias("clicks")],
    )
    conversion_counts = [
        sum_if(all_not_null(outcome), "clicks").alias(outcome)
        for outcome in event_by_outcome
    ]
    return (
        timeline.filter(all_not_null("category"))
        .groupBy("category", "platform")
        .agg(*sum_columns("clicks"), *conversion_counts)
        .withColumn("order_rate", col("ordered") / col("clicks"))
    )


def search_source_conversion(
    events: DataFrame,
    tag_lookback_micros: int = MINUTE,
    cart_lookahead_micros: int = 10 * MINUTE,
) -> DataFrame:
    """Match each search to its latest preceding tag and compute cart rates by platform and source.

    Timestamp ties between tags are broken alphabetically. Untagged searches count as keyboard input.
    """
    content_col = col("content")
    sources = SEARCH_RULES.labels
    eligible_events = events.filter(
        has_event_name(UI_OPERATION, SEARCH, ADD_TO_CART)
        & all_not_null(USER_COL, "platform", TIMESTAMP_COL)
    )
    eligible_events = (
        with_column_no_pushdown(
            eligible_events, "content", when(has_event_name(UI_OPERATION), content())
        )
        .filter(~has_event_name(UI_OPERATION) | is_search_tag(content_col))
        .withColumn("tag", SEARCH_RULES.classify(content_col))
    )
    lookups = {
        source: AsOfLookup(col("tag") == source, tag_lookback_micros)
        for source in sources
    }
    lookups["cart"] = AsOfLookup(
        has_event_name(ADD_TO_CART), cart_lookahead_micros, ahead=True
    )
    timeline = lookup_as_of_times(
        eligible_events,
        [USER_COL, "platform"],
        TIMESTAMP_COL,
        lookups,
        measures=[count_events_named(SEARCH).alias("searches")],
    )
    latest_sources = [
        when(col(source) == greatest(*sources), source) for source in sources
    ]
    return (
        timeline.filter(col("searches") > 0)
        .groupBy("platform", coalesce(*latest_sources, lit(KEYBOARD)).alias("source"))
        .agg(
            *sum_columns("searches"),
            sum_if(all_not_null("cart"), "searches").alias("carted"),
        )
        .withColumn("cart_rate", col("carted") / col("searches"))
    )
