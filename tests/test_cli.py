"""The command-line jobs chained: poll -> ingest -> load -> report."""

import json
import os


from conftest import data_dir
from helioflow import cli
from helioflow.session import work_dir
from helioflow.streaming.loaders import read_batches, loaded_schema
from helioflow.schemas import FLARES

SF = data_dir("sf0.01")


def test_jobs_chain_end_to_end(spark):
    root = work_dir(spark, "cli")
    # Made-up feed responses served from local files.
    flares = [{"flrID": "F-1", "beginTime": "2024-05-01T10:00Z", "endTime": "2024-05-01T10:30Z", "classType": "X1.5"},
              {"flrID": "F-2", "beginTime": "2024-05-01T11:00Z", "classType": "m2"}, {"flrID": None}]
    notes = [{"messageType": "CME", "messageID": "N-0"},
             {"messageType": "FLR", "messageID": "N-1", "messageBody": "0123456789## Summary:hi## Notes:"}]
    for name, body in (("flares.json", flares), ("notes.json", notes)):
        with open(os.path.join(root, name), "w") as f:
            json.dump(body, f)
    stores = os.path.join(root, "stores")
    spark.read.parquet(f"{SF}/flare_store.parquet").limit(0).write.parquet(f"{stores}/flare_store")
    spark.read.parquet(f"{SF}/alert_store.parquet").limit(0).write.parquet(f"{stores}/alert_store")
    ck = os.path.join(root, "_checkpoints")
    cli.main(["poll", "--once", "--checkpoints", ck, "--landing", f"{root}/landed",
              "--flare-url", f"file://{root}/flares.json", "--notification-url", f"file://{root}/notes.json"])
    cli.main(["ingest", "--once", "--checkpoints", ck, "--landing", f"{root}/landed",
              "--flare-store", f"{stores}/flare_store", "--alert-store", f"{stores}/alert_store", "--out", f"{root}/ingest"])
    cli.main(["load", "--once", "--checkpoints", ck, "--topic", f"{root}/ingest/topic/batch_id=*", "--out", f"{root}/tables"])
    loaded = read_batches(spark, f"{root}/tables/solar_data", loaded_schema(FLARES))
    got = {r.flr_id: (r.duration, r.class_type_encoded) for r in loaded.collect()}
    assert got == {"F-1": (1800, 51.5), "F-2": (None, None)}
    notes_loaded = spark.read.parquet(f"{root}/tables/notifications").select("message_id", "message_body").collect()
    assert [tuple(r) for r in notes_loaded] == [("N-1", "hi")]
    # JSON folders stand in for a database.
    cli.main(["load", "--once", "--checkpoints", f"{ck}/json", "--topic", f"{root}/ingest/topic/batch_id=*", "--out", f"{root}/unused",
              "--table-format", "json", "--table-option", f"path={root}/database/{{table}}"])
    assert {r.flr_id for r in spark.read.json(f"{root}/database/solar_data").collect()} == {"F-1", "F-2"}
    cli.main(["report", "strongest_flares_top10", "--data", SF, "--out", f"{root}/report"])
    assert spark.read.parquet(f"{root}/report").count() == 10
