"""Ad hoc SQL over the event log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventlens.sources.tables import EVENTS_TABLE


def run_event_sql(
    events: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL statement with `events` registered as the view `app_events`.

    Named parameters (`:name`) are bound as values, which prevents SQL injection.
    """
    events.createOrReplaceTempView(EVENTS_TABLE)
    return events.sparkSession.sql(statement, args=dict(parameters or {}))
