"""Shape of the physical plans: what runs where, and what reaches the scans."""

import contextlib
import io
import re

import pytest

from datasets import data_dir
from mediahouse.operators.captions import pending_by_hash
from mediahouse.operators.reports import collection_duplicates
from mediahouse.plans import captions, catalog, metadata, reports
from mediahouse.plans.common import source


def duplicates_unsorted(spark, folder):
    t = source(spark, folder)
    return collection_duplicates(t["media_tree"], t["media_metadata"], ordered=False)


# Queries whose only nested-loop join is against a one-row frame.
ONE_ROW_CROSS = {"caption_requests", "library_counts"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan):
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_counts_read_only_needed_columns(spark):
    plan = plan_of(reports.files_by_zone(spark, data_dir("sf0.01"), root=None).select("type"))
    assert all("preview" not in s for s in scans(plan))
    plan = plan_of(reports.duplicate_hashes(spark, data_dir("sf0.01")))
    assert scans(plan) and all("preview" not in s and "exif" not in s for s in scans(plan))


def test_zone_filter_reaches_the_scan(spark):
    plan = plan_of(reports.collection_videos(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,collection)]" in plan


def test_admission_filter_reaches_the_scan(spark):
    plan = plan_of(catalog.admitted_listing(spark, data_dir("sf0.01")))
    assert plan.count("Not(EqualTo(size,0))") == 3


def test_latest_caption_combines_before_shuffle(spark):
    plan = plan_of(captions.latest_caption(spark, data_dir("sf0.01")))
    assert "Window" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_backlog_rounds_avoid_single_partition_window(spark):
    from mediahouse.operators.metadata import backlog_rounds, metadata_backlog

    t = source(spark, data_dir("sf0.01"))
    plan = plan_of(backlog_rounds(metadata_backlog(t["media_tree"], t["media_metadata"])))
    # rows are numbered after a range-partitioned sort (checkpointed when the
    # session has a checkpoint folder); the only window runs over per-partition counts
    assert "rangepartitioning" in plan or "ExistingRDD" in plan
    assert plan.count("Window") <= 2


def test_backlog_is_an_anti_join(spark):
    plan = plan_of(metadata.metadata_backlog(spark, data_dir("sf0.01")))
    assert "left anti" in plan.lower() or "LeftAnti" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.collection_images,
        reports.image_search,
        captions.caption_backlog,
        captions.collection_caption_backlog,
        captions.caption_backlog_page,
        captions.caption_requests,
        duplicates_unsorted,
    ],
)
def test_previews_are_shuffled_by_path_only(spark, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(job(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: ([^\n]*)", plan)
    assert exchanges
    moved = [how for columns, how in exchanges if re.search(r"\bpreview#", columns)]
    assert len(moved) <= 1
    assert all(how.startswith("hashpartitioning(abs_filename#") for how in moved)


def test_uncaptioned_hashes_need_no_join(spark):
    t = source(spark, data_dir("sf0.01"))
    plan = plan_of(pending_by_hash(t["media_metadata"], t["image_captions"]))
    assert "Join" not in plan
