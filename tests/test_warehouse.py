"""The publish layer: visibility, idempotent report runs, appends."""

from datetime import datetime, timezone

import pytest

from mediahouse.sources.warehouse import Warehouse

R1 = datetime(2026, 12, 1, 3, 0, tzinfo=timezone.utc)
R2 = datetime(2026, 12, 2, 3, 0, tzinfo=timezone.utc)


def rows(spark, n, tag):
    return spark.createDataFrame([(i, tag) for i in range(n)], "i int, tag string")


def test_nothing_visible_before_commit(spark, root):
    wh = Warehouse(spark, root)
    commit = wh.new_commit()
    wh.stage("t", rows(spark, 3, "a"), commit)
    with pytest.raises(LookupError):
        wh.table("t")
    wh.commit(commit, [])
    with pytest.raises(LookupError):
        Warehouse(spark, root).table("t")


def test_newest_commit_wins_and_appends_follow_it(spark, root):
    wh = Warehouse(spark, root)
    wh.publish(tables={"t": rows(spark, 3, "a")})
    wh.publish(tables={"t": rows(spark, 2, "b")})
    wh.publish(appends={"t": rows(spark, 1, "c")})
    wh.publish(appends={"t": rows(spark, 1, "d")})
    fresh = Warehouse(spark, root)
    assert sorted(r["tag"] for r in fresh.table("t").collect()) == ["b", "b", "c", "d"]
    wh.publish(tables={"t": rows(spark, 1, "e")})
    assert [r["tag"] for r in Warehouse(spark, root).table("t").collect()] == ["e"]


def test_report_run_is_replaced_not_added(spark, root):
    wh = Warehouse(spark, root)
    wh.publish(history={"r": rows(spark, 2, "first")}, run_ts=R1)
    wh.publish(history={"r": rows(spark, 2, "again")}, run_ts=R1)
    wh.publish(history={"r": rows(spark, 1, "next")}, run_ts=R2)
    tags = sorted(r["tag"] for r in Warehouse(spark, root).history("r").collect())
    assert tags == ["again", "again", "next"]


def test_report_jobs_rerun_adds_no_rows(spark, root):
    from datasets import data_dir
    from mediahouse.plans import reports

    folder = data_dir("sf0.001")
    reports.mart_refresh(spark, folder, run_ts=R1, root=root)
    reports.mart_refresh(spark, folder, run_ts=R1, root=root)
    reports.files_by_zone(spark, folder, run_ts=R2, root=root)
    wh = Warehouse(spark, root)
    assert wh.history("library_counts").count() == 1
    zones = wh.history("files_by_zone")
    assert zones.select("ts").distinct().count() == 2
    assert zones.count() == 2 * zones.select("type").distinct().count()


def test_appends_fold_into_a_full_version(spark, root):
    from mediahouse.sources import warehouse as w

    wh = Warehouse(spark, root)
    wh.publish(tables={"t": rows(spark, 1, "base")})
    for i in range(w.MAX_APPENDS + 2):
        wh.publish(appends={"t": rows(spark, 1, f"a{i}")})
    fresh = Warehouse(spark, root)
    assert fresh.table("t").count() == w.MAX_APPENDS + 3
    assert fresh.appended_count("t") < w.MAX_APPENDS
    assert len(fresh.table_paths("t")) <= w.MAX_APPENDS


def test_markers_and_history_are_not_collected(spark, root):
    wh = Warehouse(spark, root)
    wh.publish(history={"r": rows(spark, 1, "x")}, run_ts=R1, staged=[("_mark", "7", "")])
    fresh = Warehouse(spark, root)
    assert fresh._entries() == []
    assert fresh.has_entry("_mark", "7") and not fresh.has_entry("_mark", "8")
    assert fresh.history("r").count() == 1


def test_run_key_names_the_instant():
    from datetime import timedelta

    from mediahouse.sources.warehouse import run_key

    berlin = timezone(timedelta(hours=1))
    assert run_key(R1) == run_key(R1.astimezone(berlin)) == "20261201T030000000000Z"
