from __future__ import annotations

import os

from support import data_dir
from storefunnel.__main__ import main, reports


def test_every_query_is_listed():
    names = set(reports())
    assert {"category_conversion", "price_conversion", "publish_funnel_reports", "stream_ingest_events"} <= names


def test_report_and_ingest_from_the_command_line(spark, scratch, capsys):
    out = os.path.join(scratch, "cc")
    assert main(["report", "category_conversion", "--data", data_dir("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "top_brands", "--data", data_dir("sf0.001"), "--show", "3"], spark) == 0
    assert "total_engagement" in capsys.readouterr().out
    source = os.path.join(data_dir("sf0.001"), "store_events.parquet")
    assert main(["ingest", "--source", source, "--target", os.path.join(scratch, "clean")], spark) == 0
    assert "rows_written" in capsys.readouterr().out


def test_sizing_flags_set_the_session(spark, capsys):
    from storefunnel.session import sized_conf

    keys = list(sized_conf(1, 1))
    previous = {key: spark.conf.get(key, None) for key in keys}
    try:
        assert main(["report", "distinct_event_types", "--data", data_dir("sf0.001"), "--input-bytes", str(10 * 1024**3), "--cores", "4"], spark) == 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "10"
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
