"""DataFrame -> DataFrame operators shared by batch and streaming jobs."""

from helioflow.operators import admission, envelopes, latest, records
from helioflow.operators.latest import latest_per_key

__all__ = ["admission", "envelopes", "latest", "latest_per_key", "records"]
