"""Reporting dates used when a scheduled run is started without one."""

import datetime as dt

# Monthly jobs report the month of this date.
DEFAULT_AS_OF = dt.date(2024, 6, 15)
# Daily jobs run on this day and report the day or month before it.
DEFAULT_RUN_DATE = dt.date(2024, 6, 20)
# Weekly jobs run in the week of this date.
DEFAULT_WEEK_OF = dt.date(2024, 6, 19)
