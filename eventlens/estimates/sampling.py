"""A persisted random sample of the event log, used for previews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.reports.activity import build_activity
from eventlens.reports.operations import count_actions, with_session_rates
from eventlens.sources.sinks import write_table

SAMPLE_TABLE = "event_sample"
SAMPLE_ONE_IN = 10


def store_sample(
    events: DataFrame, output_dir: str, seed: int, sampling_factor: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Write a Bernoulli sample of full event rows, with probability 1 / `sampling_factor`."""
    return write_table(
        events.sample(fraction=1 / sampling_factor, seed=seed), output_dir, SAMPLE_TABLE
    )


def sampled_operation_rates(
    sample: DataFrame, sampling_factor: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Estimate sessions and shopping actions per platform by scaling up the sample counts."""
    return with_session_rates(count_actions(build_activity(sample))).select(
        "event_name",
        "platform",
        col("events").alias("sampled"),
        (col("events") * sampling_factor).alias("events"),
        "per_session",
    )
