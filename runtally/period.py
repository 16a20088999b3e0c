"""The default reporting period for jobs. All times are UTC."""

from datetime import datetime, timedelta

PERIOD_START = datetime(2025, 3, 3)
PERIOD_END = datetime(2025, 3, 31)

# Reports compare the final week with the preceding weeks; models train on the preceding weeks.
FINAL_WEEK_START = PERIOD_END - timedelta(weeks=1)
