"""Command-line entry points for the production jobs.

Run with ``spark-submit helioflow/cli.py <command> ...`` (ship the package with
``--py-files``) or ``python -m helioflow.cli <command> ...``:

    poll     live feeds -> landed poll rows (Parquet), one cycle per minute
    ingest   landed poll rows -> admitted records on the topic
    load     topic (landed files or Kafka) -> flare and notification tables
    report   any job over a folder of tables, written as Parquet

Streaming commands run until stopped, or with ``--once`` process what is
available and exit. A failure of any query stops the command with an error.
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import SparkSession

from helioflow import schemas
from helioflow.schemas import FLARES, NOTIFICATIONS
from helioflow.sources import live
from helioflow.sources.topic import kafka_options, read_kafka_stream, read_topic_stream
from helioflow.streaming.ingest import POLL_CYCLE, FeedIngest, read_polls_stream
from helioflow.streaming.loaders import Connector, TableLoader, await_all

REPORT_MODULES = ("analytics", "chains", "connectors", "corrections", "history", "ingest", "maintenance", "steps", "streams", "tables")


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def poll(spark: SparkSession, args) -> None:
    """Fetch the feeds every cycle and land the raw responses before anything parses them."""
    live.register(spark)
    feeds = json.dumps([{"feed": schemas.NOTIFICATION_FEED, "url": args.notification_url},
                        {"feed": schemas.FLARE_FEED, "url": args.flare_url}])
    stream = spark.readStream.format("helioflow_feed").option("feeds", feeds).option("firstPollId", args.first_poll_id).load()
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(args.checkpoints, "poll"))
        .trigger(**_trigger(args))
        .start(args.landing)
    )
    await_all([query])


def ingest(spark: SparkSession, args) -> None:
    """Admit new records from landed responses and publish them to the topic folder."""
    job = FeedIngest(
        flare_store=spark.read.schema(schemas.FLARE_STORE).parquet(args.flare_store),
        alert_store=spark.read.schema(schemas.ALERT_STORE).parquet(args.alert_store),
        admitted_path=os.path.join(args.out, "admitted"),
        topic_path=os.path.join(args.out, "topic"),
        checkpoint=os.path.join(args.checkpoints, "ingest"),
        broker=Connector("kafka", {"kafka.bootstrap.servers": args.kafka, "topic": args.topic_name}) if args.kafka else None,
    )
    await_all([job.start(read_polls_stream(spark, args.landing), _trigger(args))])


def load(spark: SparkSession, args) -> None:
    """Load both tables from the topic, each query with its own checkpoint."""
    if args.kafka:
        stream = read_kafka_stream(spark, kafka_options(args.kafka, args.topic_name, args.max_per_batch))
    else:
        stream = read_topic_stream(spark, args.topic, args.max_files_per_batch)
    loaders = [
        TableLoader(
            spec=spec,
            table_path=os.path.join(args.out, spec.table),
            rejects_path=os.path.join(args.out, f"{spec.table}_rejects"),
            checkpoint=os.path.join(args.checkpoints, spec.table),
            name=f"load_{spec.table}",
            store=_database(args, spec.table),
        )
        for spec in (FLARES, NOTIFICATIONS)
    ]
    await_all([loader.start(stream, _trigger(args)) for loader in loaders])


def _database(args, table: str) -> Connector | None:
    """The connector of ``--table-format``; ``{table}`` in an option stands for the table's name."""
    if args.table_format:
        pairs = (option.partition("=")[::2] for option in args.table_option)
        return Connector(args.table_format, {name: value.replace("{table}", table) for name, value in pairs})
    return None


def report(spark: SparkSession, args) -> None:
    """Run one job over a folder of tables and write its result."""
    import importlib

    for module in REPORT_MODULES:
        job = getattr(importlib.import_module(f"helioflow.plans.{module}"), args.name, None)
        if callable(job):
            job(spark, args.data).write.mode(args.mode).parquet(args.out)
            return
    raise SystemExit(f"no job named {args.name}")


def parser() -> argparse.ArgumentParser:
    """The command-line arguments of every command."""
    p = argparse.ArgumentParser(prog="helioflow")
    sub = p.add_subparsers(dest="command", required=True)

    def streaming(cmd):
        cmd.add_argument("--checkpoints", required=True, help="folder every executor can reach")
        cmd.add_argument("--once", action="store_true", help="process what is available, then exit")
        cmd.add_argument("--every", default=POLL_CYCLE, help="trigger interval")
        return cmd

    c = streaming(sub.add_parser("poll", help=poll.__doc__))
    c.add_argument("--flare-url", required=True)
    c.add_argument("--notification-url", required=True)
    c.add_argument("--first-poll-id", default="0")
    c.add_argument("--landing", required=True)

    c = streaming(sub.add_parser("ingest", help=ingest.__doc__))
    c.add_argument("--landing", required=True)
    c.add_argument("--flare-store", required=True)
    c.add_argument("--alert-store", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--kafka", help="bootstrap servers; messages go there instead of to files")
    c.add_argument("--topic-name", default="solar-flares")

    c = streaming(sub.add_parser("load", help=load.__doc__))
    c.add_argument("--topic", help="landed topic folder")
    c.add_argument("--kafka", help="bootstrap servers")
    c.add_argument("--topic-name", default="solar-flares")
    c.add_argument("--max-per-batch", type=int, default=100000, help="Kafka messages per micro-batch")
    c.add_argument("--max-files-per-batch", type=int, default=None)
    c.add_argument("--out", required=True)
    c.add_argument("--table-format", help="data source of a database that takes the rows instead of files")
    c.add_argument("--table-option", action="append", default=[], help="name=value for that data source, repeatable")

    c = sub.add_parser("report", help=report.__doc__)
    c.add_argument("name")
    c.add_argument("--data", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--mode", default="errorifexists")
    return p


def main(argv: list[str] | None = None) -> None:
    """Run one command in the current (or a new) Spark session."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"helioflow-{args.command}").getOrCreate()
    {"poll": poll, "ingest": ingest, "load": load, "report": report}[args.command](spark, args)


if __name__ == "__main__":
    main()
