"""Column -> Column functions used by the pipelines."""

from helioflow.functions.classes import CLASS_BASE, class_letter, class_score
from helioflow.functions.json import array_elements, is_json_object, text_field
from helioflow.functions.text import marker_case, summary
from helioflow.functions.times import (
    FEED_TIME_PATTERN,
    duration_seconds,
    feed_time,
    minutes_between,
    utc_day,
    utc_hour,
    utc_month,
)

__all__ = [
    "CLASS_BASE",
    "FEED_TIME_PATTERN",
    "array_elements",
    "class_letter",
    "class_score",
    "duration_seconds",
    "feed_time",
    "is_json_object",
    "marker_case",
    "minutes_between",
    "summary",
    "text_field",
    "utc_day",
    "utc_hour",
    "utc_month",
]
