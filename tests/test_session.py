from __future__ import annotations

import glob
import os

from storefunnel.plans.streams import single_table_glob
from storefunnel.session import output_path, run_path, shared_dir


def test_outputs_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base
    assert output_path(spark, "a", "b") == f"{base}/storefunnel/a/b"
    assert run_path(spark, "x") != run_path(spark, "x")


def test_stream_glob_matches_exactly_one_table(scratch):
    for name in ("store_events.parquet", "store_events_v2.parquet", "store_eventsX.parquet", "event_text_rows.parquet"):
        open(os.path.join(scratch, name), "w").close()
    assert [os.path.basename(p) for p in glob.glob(single_table_glob(scratch, "store_events"))] == ["store_events.parquet"]


def test_sizes_follow_the_input():
    from storefunnel.session import sized_conf

    tb = 1024**4
    big = sized_conf(100 * tb, 4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024
    assert int(big["spark.sql.files.maxPartitionBytes"]) <= 1024**3
    small = sized_conf(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 128 * 1024**2
