"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column | str) -> Column:
    days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))
