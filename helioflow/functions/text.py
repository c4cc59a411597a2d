"""Notification body handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_MARKER = "## Summary:"
NOTES_MARKER = "## Notes:"


def summary(body: Column) -> Column:
    """The text between the first summary marker and the first notes marker.

    Positions count code points and white space is kept. Without a summary
    marker the text starts at the 11th character; without a notes marker it
    stops before the last character. An inverted or empty span gives ''.
    """
    start = F.instr(body, SUMMARY_MARKER) + F.lit(len(SUMMARY_MARKER) - 1)
    notes = F.instr(body, NOTES_MARKER)
    end = F.when(notes > 0, notes - 1).otherwise(F.length(body) - 1)
    return F.substring(body, start + 1, F.greatest(end - start, F.lit(0)))


def marker_case(body: Column) -> Column:
    """Which markers a body holds: null_body, both, inverted, summary_only, notes_only, neither."""
    s = F.instr(body, SUMMARY_MARKER)
    n = F.instr(body, NOTES_MARKER)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when((s > 0) & (n > 0) & (s < n), F.lit("both"))
        .when((s > 0) & (n > 0), F.lit("inverted"))
        .when(s > 0, F.lit("summary_only"))
        .when(n > 0, F.lit("notes_only"))
        .otherwise(F.lit("neither"))
    )
