"""Turn overlapping JSON event feeds into deduplicated, typed tables with Spark.

Two feeds are built in: solar flares (duration, class letter and class score)
and their notifications (summary extraction).
"""

__version__ = "0.1.0"
