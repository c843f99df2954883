"""The end-to-end refresh against the individual jobs, and the crawl stream
against the batch refresh."""
from datasets import data_dir
from mediahouse.operators import captions as cap
from mediahouse.operators import metadata as md
from mediahouse.plans import catalog, refresh
from mediahouse.plans.common import DEFAULT_RUN_TS, Inputs
from mediahouse.sources.tables import LISTING_TABLES, TableFolder
from mediahouse.streaming.crawls import CRAWL_MARKER, stream_catalog_refresh
from mediahouse.sources.warehouse import Warehouse
from mediahouse.streaming.common import stream_warehouse


def summary_dict(df):
    row = df.first().asDict()
    row.pop("run_ts")
    return row


def test_full_refresh_matches_the_individual_jobs(spark, root):
    folder = data_dir("sf0.001")
    got = summary_dict(refresh.full_refresh(spark, folder, root=f"{root}/full"))
    assert got["new_files"] == catalog.new_files(spark, folder).count()
    assert got["vanished_files"] == catalog.vanished_files(spark, folder).count()
    assert got["catalog_files"] == catalog.catalog_sync(spark, folder, root=f"{root}/sync").count()
    state = Inputs(spark, seed=folder, wh=Warehouse(spark, f"{root}/full"))
    # the metadata step enriched the backlog of the synced catalog from the reply log
    synced = Inputs(spark, seed=folder, wh=Warehouse(spark, f"{root}/sync"))
    backlog = md.metadata_backlog(synced["media_tree"], synced["media_metadata"])
    stored = md.stored_from_replies(backlog, synced["extractor_replies"])
    assert got["metadata_stored"] == stored.count()
    assert got["metadata_failed"] == backlog.count() - stored.count()
    assert got["captions_failed"] == 0
    # every hash with a preview is captioned after the run
    assert cap.caption_backlog(state["media_metadata"], state["image_captions"]).count() == 0


def stage_crawl(spark, folder, stage, crawl_id):
    tables = TableFolder(spark, folder)
    crawl = f"{stage}/crawls/{crawl_id}"
    for table in LISTING_TABLES.values():
        tables[table].write.parquet(f"{crawl}/{table}.parquet")
    spark.createDataFrame([(crawl_id, DEFAULT_RUN_TS, crawl)], CRAWL_MARKER).coalesce(1).write.json(
        f"{stage}/markers/{crawl_id}"
    )


def test_crawl_stream_applies_crawls_in_order(spark, root):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from mediahouse.plans.catalog import run_catalog_sync

    folder = data_dir("sf0.001")
    stage = f"{root}/stage"
    stage_crawl(spark, folder, stage, "crawl-1")
    # the second crawl lists collection and archive again but finds the trash empty
    tables = TableFolder(spark, folder)
    crawl2 = f"{stage}/crawls/crawl-2"
    for table in LISTING_TABLES.values():
        df = tables[table]
        if table == "listing_trash":
            df = df.limit(0)
        df.write.parquet(f"{crawl2}/{table}.parquet")
    later = DEFAULT_RUN_TS + timedelta(hours=1)
    spark.createDataFrame([("crawl-2", later, crawl2)], CRAWL_MARKER).coalesce(1).write.json(f"{stage}/markers/crawl-2")

    summaries = stream_catalog_refresh(spark, f"{stage}/markers/*", folder, root=f"{root}/stream")
    assert summaries.count() == 2
    tree = stream_warehouse(spark, f"{root}/stream").table("media_tree")
    assert tree.where(F.col("type") == "trash").count() == 0

    # the same two syncs as batch jobs give the same catalog
    wh = Warehouse(spark, f"{root}/batch")
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=f"{stage}/crawls/crawl-1"), wh, DEFAULT_RUN_TS)
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=crawl2), wh, later)
    batch = sorted(r[0] for r in wh.table("media_tree").select("abs_filename").collect())
    assert sorted(r[0] for r in tree.select("abs_filename").collect()) == batch
    deleted = stream_warehouse(spark, f"{root}/stream").table("file_deleted_log")
    assert deleted.where(F.col("tree_del_ts") == F.lit(later)).count() > 0
