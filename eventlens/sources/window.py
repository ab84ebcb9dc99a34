"""The range of daily shards that a report covers."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub

from eventlens.functions.dates import REPORT_ZONE, epoch_micros, local_date

# Default lookback in days. Both bounds are inclusive, so the default window spans 31 shards.
TRAILING_DAYS = 30


def today(zone: str = REPORT_ZONE) -> date:
    """Return the current date in the reporting time zone."""
    return datetime.now(ZoneInfo(zone)).date()


@dataclass(frozen=True)
class ShardWindow:
    """An inclusive range of shard dates. The window is empty if `start` is after `end`."""

    start: date
    end: date

    @classmethod
    def resolve(
        cls,
        start: date | None = None,
        end: date | None = None,
        *,
        days: int = TRAILING_DAYS,
        zone: str = REPORT_ZONE,
    ) -> "ShardWindow":
        """Build a window, defaulting `end` to today and `start` to `days` before `end`."""
        end = end or today(zone)
        return cls(start or end - timedelta(days=days), end)

    @property
    def period(self) -> str:
        """The window as readers see it: 2024/03/01~2024/03/31."""
        return f"{self.start:%Y/%m/%d}~{self.end:%Y/%m/%d}"

    @property
    def shard_keys(self) -> tuple[str, str]:
        """The name suffixes of the first and last daily tables."""
        return f"{self.start:%Y%m%d}", f"{self.end:%Y%m%d}"

    def covers(self) -> Column:
        """Return a predicate matching shards in the window, which enables partition pruning."""
        return col("shard_date").between(self.start, self.end)


def request_windows(requests: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Return each request's `request_id`, `start` and `end`, defaulting `end` to the request date."""
    requested_on = local_date(epoch_micros(col("requested_at")), zone)
    end = coalesce("end_date", requested_on)
    start = coalesce("start_date", date_sub(end, TRAILING_DAYS))
    return requests.select("request_id", start.alias("start"), end.alias("end"))
