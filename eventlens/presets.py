"""Default parameters for the named queries, covering March 2024."""

from datetime import date, datetime

from eventlens.sources.window import ShardWindow

RUN_DATE = date(2024, 3, 31)
WINDOW = ShardWindow.resolve(end=RUN_DATE)

# Time at which the previous run read the log (UTC). Rows loaded since then are late arrivals.
PREVIOUS_RUN = datetime(2024, 3, 25)

# Boundaries between consecutive incremental loads of the profile table (UTC).
LOAD_BOUNDARIES = (datetime(2024, 3, 15), datetime(2024, 4, 1))

SAMPLE_SEED = 20240331
