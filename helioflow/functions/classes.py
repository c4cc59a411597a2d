"""Flare class letter and numeric class score.

A class text such as ``M1.5`` has a letter band and a magnitude. The score adds
the band's base to the magnitude, so ``M1.5`` scores 41.5 and ``X28`` 78.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base score of each class band, keyed by the first character (case-sensitive).
CLASS_BASE = {"A": 10.0, "B": 20.0, "C": 30.0, "M": 40.0, "X": 50.0}

# A decimal number, surrounding white space allowed (as in "M 1.5").
_MAGNITUDE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def class_letter(class_type: Column) -> Column:
    """First run of ASCII letters; '' when there is none; NULL stays NULL."""
    return F.regexp_extract(class_type, "([A-Za-z]+)", 1)


def class_score(class_type: Column) -> Column:
    """Band base of the first character plus the rest read as a number, as DOUBLE.

    NULL when the first character is no known band or the rest is not a number.
    """
    first = F.substring(class_type, 1, 1)
    base = F.lit(None).cast("double")
    for letter, value in reversed(list(CLASS_BASE.items())):
        base = F.when(first == F.lit(letter), F.lit(value)).otherwise(base)
    rest = F.substr(class_type, F.lit(2))
    magnitude = F.when(rest.rlike(_MAGNITUDE), F.trim(rest).try_cast("double"))
    return base + magnitude
