"""Listing real folders: nested files counted, hidden ones skipped, missing folders empty."""

import os

from streamlake.sources.inventory import list_folder, summarize


def touch(path, data=b""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_listing_and_totals(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    touch(os.path.join(root, "a.json"), b"x" * 10)
    touch(os.path.join(root, "sub", "b.json"), b"y" * 5)
    touch(os.path.join(root, "_tmp.json"), b"z")
    touch(os.path.join(root, ".hidden.json"), b"z")
    touch(os.path.join(root, "empty.json"))
    rows = {os.path.basename(r["path"]): r for r in list_folder(spark, root).collect()}
    assert {"a.json", "b.json"} <= set(rows)
    assert not {"_tmp.json", ".hidden.json"} & set(rows)
    assert rows["a.json"]["size_bytes"] == 10 and rows["a.json"]["size_mb"] == 10 / 1048576
    totals = summarize(list_folder(spark, root)).first()
    assert totals["total_files"] == len(rows) and totals["total_bytes"] == 15


def test_missing_and_empty_folders_summarise_to_zero(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "empty"))
    for path in (os.path.join(scratch_dir, "empty"), os.path.join(scratch_dir, "missing")):
        totals = summarize(list_folder(spark, path)).first()
        assert (totals["total_files"], totals["total_bytes"], totals["total_size_mb"], totals["total_size_gb"]) == (0, 0, 0.0, 0.0)
