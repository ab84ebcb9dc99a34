"""Impact of app crashes on checkouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    substring_index,
    when,
)

from eventlens.functions.dates import MINUTE
from eventlens.functions.events import has_event_name, all_not_null
from eventlens.functions.params import param
from eventlens.operators.timeline import AsOfLookup, lookup_as_of_times
from eventlens.vocabulary import (
    BEGIN_CHECK,
    CHECKOUT_PROGRESS,
    CRASH,
    PURCHASE,
    TIMESTAMP_COL,
    USER_COL,
)


def crash_impact(events: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Count crashes, affected users and lost checkouts per platform and crash signature.

    `signature` is the first line of the stack trace. A crash is `in_checkout` if the user had a
    checkout event at most `max_gap` before it and has not purchased since. It is `not_recovered` if
    they also make no purchase within `max_gap` after it. Duplicate crash reports are counted once.
    """
    is_crash = has_event_name(CRASH)
    is_checkout_step = has_event_name(BEGIN_CHECK, CHECKOUT_PROGRESS)
    crash_columns = {
        "is_crash": is_crash,
        "platform": when(is_crash, col("platform")),
        "signature": when(is_crash, substring_index(param("trace"), "\n", 1)),
    }
    lookups = {
        "last_step": AsOfLookup(is_checkout_step, max_gap),
        "last_order": AsOfLookup(has_event_name(PURCHASE), max_gap),
        "next_order": AsOfLookup(has_event_name(PURCHASE), max_gap, ahead=True),
    }
    relevant_events = events.filter(
        (is_checkout_step | has_event_name(CRASH, PURCHASE))
        & all_not_null(USER_COL, TIMESTAMP_COL)
    )
    as_of_times = lookup_as_of_times(
        relevant_events.withColumns(crash_columns),
        [USER_COL],
        TIMESTAMP_COL,
        lookups,
        by=list(crash_columns),
    )

    purchased_since_step = (col("last_order") >= col("last_step")).eqNullSafe(True)
    in_checkout = all_not_null("last_step") & ~purchased_since_step
    grouped_crashes = as_of_times.filter("is_crash").groupBy("platform", "signature")
    return grouped_crashes.agg(
        count("*").alias("crashes"),
        count_distinct(USER_COL).alias("users"),
        F.min(TIMESTAMP_COL).alias("first_seen"),
        F.max(TIMESTAMP_COL).alias("last_seen"),
        count_if(in_checkout).alias("in_checkout"),
        count_if(in_checkout & ~all_not_null("next_order")).alias("not_recovered"),
    )
