"""The landing loader, listing and snapshot sink on files the tests write.

All documents are made up for the tests; one file is cut short on purpose.
"""

import json
import os
import tempfile

import pytest


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def landing_dir():
    root = tempfile.mkdtemp(prefix="dockline-landing-")
    _write(root, "zone_01/2024-03-05_13-00-00.json",
           json.dumps([{"id": "a", "additionalProperties": [{"key": "x"}]}, {"id": 7}]) + "\n")
    _write(root, "zone_01/2024-03-05_14-00-00.json", json.dumps({"id": "solo"}))
    _write(root, "zone_02/2024-03-05_15-00-00.json", "[]")
    _write(root, "zone_02/2024-03-05_16-00-00.json.tmp", '[{"id": "cut')
    _write(root, "zone_02/_manifest.csv", "path,stations\n")
    _write(root, "zone 03/2024-03-05_17-00-00.json", json.dumps([{"id": "sp+ace"}]))
    return root


def test_inbox_takes_json_once_and_cleans_up_only_taken_files(spark):
    from dockline.streaming.ingest import start_inbox
    work = tempfile.mkdtemp(prefix="dockline-inbox-")
    inbox = os.path.join(work, "inbox")
    _write(inbox, "a/2024-03-05_13-00-00.json", json.dumps([{"id": "a"}]))
    _write(inbox, "a/2024-03-05_13-00-00.json.tmp", '[{"id"')
    _write(inbox, "a/_manifest.csv", "x\n")
    for _ in range(2):
        q = start_inbox(spark, inbox, os.path.join(work, "taken"), os.path.join(work, "ckpt"),
                        cleanup=True)
        q.awaitTermination()
        _write(inbox, "a/2024-03-05_14-00-00.json", json.dumps([{"id": "b"}]))
    q = start_inbox(spark, inbox, os.path.join(work, "taken"), os.path.join(work, "ckpt"),
                    cleanup=True)
    q.awaitTermination()
    taken = sorted(r.filename for r in spark.read.parquet(os.path.join(work, "taken")).collect())
    assert taken == ["a/2024-03-05_13-00-00.json", "a/2024-03-05_14-00-00.json"]
    left = sorted(os.listdir(os.path.join(inbox, "a")))
    assert "_manifest.csv" in left and "2024-03-05_13-00-00.json.tmp" in left
    assert "2024-03-05_13-00-00.json" not in left
