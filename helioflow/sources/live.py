"""Fetching the feeds over HTTP on executors.

Two ways in:

* :func:`fetch_responses` turns a DataFrame of requests ``(poll_id, feed, url)``
  into poll rows, fetching in Arrow batches inside Spark tasks, so requests are
  spread over the cluster.
* :class:`FeedSource` is a Python data source (``format("helioflow_feed")``)
  that polls a fixed set of feed URLs: as a batch it fetches each once; as a
  stream every micro-batch is one poll cycle, notification feed first.

Responses cannot be fetched twice with the same result, so land the poll rows
(for example with a Parquet sink) before parsing them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

POLL_SCHEMA = "poll_id bigint, feed string, fetched_at timestamp, status int, body string"

DEFAULT_TIMEOUT = 30.0
#: Characters of bodies after which a task hands its rows on.
BATCH_CHARS = 8 << 20


def fetch(url: str, timeout: float = DEFAULT_TIMEOUT) -> tuple[int | None, str | None]:
    """HTTP status and body text of one request; status NULL when the request itself fails."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None) or 200
            return int(status), body
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError) as e:
        return None, str(e)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _poll_rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["poll_id", "feed", "fetched_at", "status", "body"])
    frame["status"] = frame["status"].astype("Int32")
    return frame


def fetch_in_portions(batches: Iterator[pd.DataFrame], timeout: float, most_chars: int) -> Iterator[pd.DataFrame]:
    """Fetch every request; poll rows are handed on whenever their bodies reach ``most_chars`` characters."""
    rows, size = [], 0
    for batch in batches:
        for poll_id, feed, url in zip(batch["poll_id"], batch["feed"], batch["url"]):
            status, body = fetch(url, timeout)
            rows.append((poll_id, feed, pd.Timestamp(_now()), status, body))
            size += len(body or "")
            if size >= most_chars:
                yield _poll_rows(rows)
                rows, size = [], 0
    if rows:
        yield _poll_rows(rows)


def fetch_responses(requests: DataFrame, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch every request ``(poll_id, feed, url)`` inside Spark tasks; returns poll rows.

    However many requests a task has, it holds few responses at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fetch_in_portions(batches, timeout, BATCH_CHARS)

    return requests.select("poll_id", "feed", "url").mapInPandas(run, POLL_SCHEMA)


class FeedRequest(InputPartition):
    """One request: the poll id it lands under, the feed and its URL."""

    def __init__(self, poll_id: int, feed: str, url: str):
        self.poll_id = poll_id
        self.feed = feed
        self.url = url


def _requests(options: dict) -> list[tuple[str, str]]:
    """``feeds`` option: a JSON list of ``{"feed": name, "url": url}`` in fetch order."""
    return [(f["feed"], f["url"]) for f in json.loads(options["feeds"])]


def _fetch_partition(partition: FeedRequest, timeout: float):
    status, body = fetch(partition.url, timeout)
    yield (partition.poll_id, partition.feed, _now(), status, body)


class FeedBatchReader(DataSourceReader):
    """Fetches every configured feed once, one partition per request."""

    def __init__(self, options: dict):
        self.feeds = _requests(options)
        self.first_id = int(options.get("firstPollId", "0"))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))

    def partitions(self):
        return [FeedRequest(self.first_id + i, feed, url) for i, (feed, url) in enumerate(self.feeds)]

    def read(self, partition):
        return _fetch_partition(partition, self.timeout)


class FeedStreamReader(DataSourceStreamReader):
    """Each micro-batch fetches every feed once, however long the last one was ago.

    An offset is the time of its poll in epoch milliseconds, and poll ids derive from it. So
    ids keep growing across restarts, every start fetches, and a micro-batch that runs again
    after a crash uses the ids it had.
    """

    def __init__(self, options: dict):
        self.feeds = _requests(options)
        self.first_id = int(options.get("firstPollId", "0"))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))
        self.latest = 0

    def initialOffset(self) -> dict:
        return {"cycle": 0}

    def latestOffset(self) -> dict:
        self.latest = max(self.latest + 1, time.time_ns() // 1_000_000)
        return {"cycle": self.latest}

    def partitions(self, start: dict, end: dict):
        first = self.first_id + end["cycle"] * len(self.feeds)
        return [FeedRequest(first + i, feed, url) for i, (feed, url) in enumerate(self.feeds)]

    def read(self, partition):
        return _fetch_partition(partition, self.timeout)

    def commit(self, end: dict) -> None:
        pass


class FeedSource(DataSource):
    """Poll JSON feeds over HTTP: ``spark.read.format("helioflow_feed").option("feeds", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "helioflow_feed"

    def schema(self) -> str:
        return POLL_SCHEMA

    def reader(self, schema):
        return FeedBatchReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def register(spark) -> None:
    """Make ``format("helioflow_feed")`` available in this session."""
    import sys

    from pyspark import cloudpickle

    # The reader classes travel to Python workers with their code, so workers
    # need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedSource)
