"""Hand-built rows for the rules the test tables cannot pin down precisely."""

import base64
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from mediahouse.functions.ranking import global_position
from mediahouse.operators import captions as cap
from mediahouse.operators import enrich, listing, metadata, reports, sync
from mediahouse.operators.enrich import describe_captioner
from mediahouse.plans.captions import run_caption_update
from mediahouse.plans.catalog import run_catalog_sync
from mediahouse.plans.common import Inputs
from mediahouse.sources.warehouse import Warehouse
from tables import RUN, T0, T1, frame, listed, tree_row, write_folder

C = "/srv/media/collection"
A = "/srv/media/archive"
TR = "/srv/media/trash"


def zones(spark, collection=(), archive=(), trash=()):
    return {
        "collection": frame(spark, "listing_collection", list(collection)),
        "archive": frame(spark, "listing_archive", list(archive)),
        "trash": frame(spark, "listing_trash", list(trash)),
    }


def paths(df, column="abs_filename"):
    return sorted(r[column] for r in df.select(column).collect())


# -- admission rule and union ---------------------------------------------------------


def test_admission_rule(spark):
    rows = [
        listed(f"{C}/x/a.JpG"),
        listed(f"{C}/x/_DSC0001.NEF"),
        listed(f"{C}/x/CaptureOne/a.jpg"),
        listed(f"{C}/captureone/b.jpg"),
        listed(f"{C}/.hidden/a.jpg"),
        listed(f"{C}/x/a.jpg.xmp"),
        listed(f"{C}/x/a.avi"),
        listed(f"{C}/x/zero.jpg", size=0),
        listed(f"{C}/x/noext"),
        listed(f"{C}/x/trailing."),
        listed(f"{C}/x/tree.csv"),
        listed(f"{C}/x/K.MOV"),
        # the Kelvin sign lower-cases to 'k' in Unicode, not in the ASCII-only rule
        listed(f"{C}/x/a.KPG"),
    ]
    got = paths(listing.media_filter(listing.tag_zones(zones(spark, collection=rows))))
    assert got == sorted([f"{C}/x/a.JpG", f"{C}/x/_DSC0001.NEF", f"{C}/x/K.MOV"])


def test_union_drops_exact_repeats_only(spark):
    row = listed(f"{C}/x/a.jpg")
    older = listed(f"{C}/x/a.jpg", snap=T0)
    out = listing.listing_union(zones(spark, collection=[row, row, older]))
    assert out.count() == 2


# -- catalog sync ---------------------------------------------------------------------


def sync_once(spark, root, **tables):
    folder = write_folder(spark, tempfile.mkdtemp(dir=root), **tables)
    wh = Warehouse(spark, f"{root}/wh")
    return wh, run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=folder), wh, RUN)


def test_new_path_listed_twice_refuses_and_publishes_nothing(spark, root):
    with pytest.raises(sync.SyncConflict):
        sync_once(
            spark,
            root,
            listing_collection=[listed(f"{C}/x/new.jpg"), listed(f"{C}/x/new.jpg", snap=T0)],
        )
    assert Warehouse(spark, f"{root}/wh")._entries() == []


def test_new_path_with_log_row_refuses(spark, root):
    with pytest.raises(sync.SyncConflict):
        sync_once(
            spark,
            root,
            listing_collection=[listed(f"{C}/x/new.jpg")],
            file_log=[(f"{C}/x/new.jpg", T0, None, None, None)],
        )


def test_known_path_with_new_size_keeps_stored_values(spark, root):
    wh, out = sync_once(
        spark,
        root,
        listing_collection=[listed(f"{C}/x/a.jpg", size=5)],
        media_tree=[tree_row(f"{C}/x/a.jpg", size=1)],
    )
    assert [r["size"] for r in wh.table("media_tree").collect()] == [1]


def test_deletions_only_and_moves(spark, root):
    wh, out = sync_once(
        spark,
        root,
        listing_trash=[listed(f"{TR}/x/moved.jpg")],
        media_tree=[tree_row(f"{C}/x/gone.jpg"), tree_row(f"{C}/x/moved.jpg")],
        media_metadata=[(f"{C}/x/gone.jpg", "h1", None, None), (f"{C}/x/moved.jpg", "h2", None, None)],
        file_log=[(f"{C}/x/gone.jpg", T0, None, None, "h1"), (f"{C}/x/moved.jpg", T0, T0, None, "h2")],
        image_captions=[("h2", 1, "a bird", T0)],
    )
    assert paths(wh.table("media_tree")) == [f"{TR}/x/moved.jpg"]
    assert wh.table("media_metadata").count() == 0
    assert paths(spark.read.parquet(out["sync_archived"])) == [f"{C}/x/gone.jpg", f"{C}/x/moved.jpg"]
    log = wh.table("file_log").collect()
    assert [(r["abs_filename"], r["hash"]) for r in log] == [(f"{TR}/x/moved.jpg", None)]
    # captions stay with the content
    assert Inputs(spark, seed=None, wh=wh).published("image_captions") is False


def test_delete_add_delete_gives_two_archive_rows(spark, root):
    path = f"{C}/x/a.jpg"
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(path)],
        file_log=[(path, T0, None, None, None)],
    )
    wh = Warehouse(spark, f"{root}/wh")
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=folder), wh, T0)  # empty crawl: deleted
    back = write_folder(spark, tempfile.mkdtemp(dir=root), listing_collection=[listed(path)])
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=back), wh, T1)  # listed again: added
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh, crawl=folder), wh, RUN)  # gone again
    deleted = wh.table("file_deleted_log").collect()
    assert sorted(r["tree_del_ts"] for r in deleted) == [T0.replace(tzinfo=None), RUN.replace(tzinfo=None)]


def test_sync_is_idempotent(spark, root):
    tables = dict(
        listing_collection=[listed(f"{C}/x/a.jpg"), listed(f"{C}/x/b.jpg")],
        listing_archive=[listed(f"{A}/y/c.NEF")],
        media_tree=[tree_row(f"{C}/x/a.jpg"), tree_row(f"{C}/x/old.jpg")],
        file_log=[(f"{C}/x/a.jpg", T0, None, None, None), (f"{C}/x/old.jpg", T0, None, None, None)],
    )
    folder = write_folder(spark, tempfile.mkdtemp(dir=root), **tables)
    wh = Warehouse(spark, f"{root}/wh")
    names = ("media_tree", "file_log", "file_deleted_log")
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh), wh, RUN)
    first = {name: sorted(map(tuple, wh.table(name).collect())) for name in names}
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh), wh, RUN)
    assert {name: sorted(map(tuple, wh.table(name).collect())) for name in names} == first
    assert paths(wh.table("media_tree")) == sorted(
        [f"{C}/x/a.jpg", f"{C}/x/b.jpg", f"{A}/y/c.NEF"]
    )


# -- metadata ---------------------------------------------------------------------------


def test_size_cutoff(spark):
    tree = frame(spark, "media_tree", [tree_row(f"{C}/x/a.jpg", size=999_999_999), tree_row(f"{C}/x/b.jpg", size=1_000_000_000)])
    backlog = metadata.metadata_backlog(tree, frame(spark, "media_metadata", []))
    assert paths(backlog) == [f"{C}/x/a.jpg"]


def test_backlog_page_flag_at_exactly_n(spark):
    tree = frame(spark, "media_tree", [tree_row(f"{C}/x/{i}.jpg") for i in range(3)])
    backlog = metadata.metadata_backlog(tree, frame(spark, "media_metadata", []))
    page = metadata.metadata_backlog_page(backlog, n=3).collect()
    assert [r["abs_filename"] for r in page] == [f"{C}/x/2.jpg", f"{C}/x/1.jpg", f"{C}/x/0.jpg"]
    assert all(r["has_more_pages"] for r in page)
    assert not any(r["has_more_pages"] for r in metadata.metadata_backlog_page(backlog, n=4).collect())


def test_decode_replies(spark):
    # Made-up service replies for the test.
    good = json.dumps({"hash": "ab", "exif": {"Image Make": "X"}, "preview": base64.b64encode(b"\x00\x01").decode()})
    rows = [
        ("/ok", 200, good, T0),
        ("/null-fields", 200, json.dumps({"hash": "cd", "exif": None, "preview": None}), T0),
        ("/server", 503, good, T0),
        ("/truncated", 200, good[:20], T0),
        ("/not-json", 200, "Internal Server Error", T0),
        ("/no-body", 200, None, T0),
        ("/number-hash", 200, json.dumps({"hash": 12, "exif": None, "preview": None}), T0),
        ("/empty-hash", 200, json.dumps({"hash": "", "exif": None, "preview": None}), T0),
        ("/string-exif", 200, json.dumps({"hash": "ef", "exif": "x", "preview": None}), T0),
        ("/bad-base64", 200, json.dumps({"hash": "ef", "exif": None, "preview": "abc"}), T0),
        ("/wrapped-base64", 200, json.dumps({"hash": "ef", "exif": None, "preview": "AAEC\nAAEC"}), T0),
        ("/array", 200, "[1, 2]", T0),
    ]
    out = {r["abs_filename"]: r for r in metadata.decode_replies(frame(spark, "extractor_replies", rows)).collect()}
    assert out["/ok"]["hash"] == "ab" and json.loads(out["/ok"]["exif"]) == {"Image Make": "X"}
    assert bytes(out["/ok"]["preview"]) == b"\x00\x01" and out["/ok"]["error"] is None
    assert out["/null-fields"]["error"] is None and out["/null-fields"]["exif"] is None
    assert out["/server"]["error"] == "status 503" and out["/server"]["hash"] is None
    for bad in ("/truncated", "/not-json", "/no-body", "/number-hash", "/empty-hash", "/string-exif", "/bad-base64", "/wrapped-base64", "/array"):
        assert out[bad]["error"] == "malformed", bad


def test_upsert_takes_null_preview(spark):
    stored = frame(spark, "media_metadata", [("/a", "h", "{}", b"xyz"), ("/b", "h", "{}", b"xyz")])
    incoming = frame(spark, "media_metadata", [("/a", "h", "{}", None), ("/b", "h", "{}", b"xyz"), ("/c", "k", None, None)])
    out = {r["abs_filename"]: r for r in metadata.metadata_upsert(stored, incoming).collect()}
    assert out["/a"]["action"] == "update" and out["/a"]["preview"] is None
    assert out["/b"]["action"] == "keep"
    assert out["/c"]["action"] == "insert"


def test_compact_json_keeps_strings(spark):
    from mediahouse.functions.replies import compact_json

    df = spark.createDataFrame([('{ "a b" : " x  y ",\n "c": [1, 2] }',), ("{ }",), (None,)], "t string")
    got = [r[0] for r in df.select(compact_json(F.col("t"))).collect()]
    assert got == ['{"a b":" x  y ","c":[1,2]}', "{}", None]


# -- reports ----------------------------------------------------------------------------


def test_library_counts_preview_and_exif_thresholds(spark):
    tree = frame(spark, "media_tree", [tree_row(f"{C}/x/{i}.jpg") for i in range(7)])
    meta = frame(
        spark,
        "media_metadata",
        [
            (f"{C}/x/0.jpg", "h0", '{"a":"1"}', None),
            (f"{C}/x/1.jpg", "h1", '{"a":"1"}', b"x" * 99),
            (f"{C}/x/2.jpg", "h2", '{"a":"1"}', b"x" * 100),
            (f"{C}/x/3.jpg", "h3", '{"a":"1"}', b"x" * 101),
            (f"{C}/x/4.jpg", "h4", None, b"x" * 200),
            (f"{C}/x/5.jpg", "h5", "{}", b"x" * 200),
            (f"{C}/x/6.jpg", "h6", "{ }", b"x" * 200),
        ],
    )
    row = reports.library_counts(tree, meta, RUN).first()
    assert row["metadata_nopreview"] == 2
    assert row["metadata_noexif"] == 2
    assert row["metadata_full"] == 2  # 101 bytes and '{ }' with 200 bytes
    assert row["known_files_collection"] == 7 and row["metadata_ratio"] == 1.0
    counts = reports.previews_by_zone(tree, meta, RUN).first()
    assert counts["count"] == 6


def test_ratio_null_for_trash_only(spark):
    tree = frame(spark, "media_tree", [tree_row(f"{TR}/x/a.jpg")])
    assert reports.library_counts(tree, frame(spark, "media_metadata", []), RUN).first()["metadata_ratio"] is None


def test_shutter_counts(spark):
    def exif(v):
        return json.dumps({"EXIF BodySerialNumber": "S1", "MakerNote TotalShutterReleases": v})

    values = ["9", "10", "n/a", "", " 123 ", "1,234", "99999999999", "+7", "-3", "1.5"]
    meta = frame(spark, "media_metadata", [(f"/p{i}", "h", exif(v), None) for i, v in enumerate(values)])
    got = {r["abs_filename"]: r["shutter_count"] for r in reports.exif_fields(meta).collect()}
    assert [got[f"/p{i}"] for i in range(len(values))] == [9, 10, None, None, 123, None, None, 7, -3, None]
    stats = reports.camera_stats(meta).first()
    assert (stats["col_min_shutter_count"], stats["col_max_shutter_count"]) == (-3, 123)


def test_duplicates_count_collection_list_all_zones(spark):
    tree = frame(spark, "media_tree", [tree_row(p) for p in (f"{C}/a.jpg", f"{C}/b.jpg", f"{A}/c.jpg", f"{C}/d.jpg", f"{A}/e.jpg")])
    meta = frame(
        spark,
        "media_metadata",
        [(f"{C}/a.jpg", "h", None, None), (f"{C}/b.jpg", "h", None, None), (f"{A}/c.jpg", "h", None, None),
         (f"{C}/d.jpg", "k", None, None), (f"{A}/e.jpg", "k", None, None)],
    )
    out = reports.collection_duplicates(tree, meta).collect()
    assert [(r["abs_filename"], r["cnt"], r["delete"]) for r in out] == [
        (f"{A}/c.jpg", 2, False), (f"{C}/a.jpg", 2, False), (f"{C}/b.jpg", 2, False)
    ]


def test_caption_views(spark):
    caps = frame(spark, "image_captions", [("h", 1, "old", T0), ("h", 2, "new", T1), ("h", 1, "tie-low", T1), ("h", 2, "new", T1)])
    assert cap.caption_versions(caps).count() == 2
    assert [tuple(r) for r in cap.latest_caption(caps).collect()] == [("h", "new")]


def test_caption_page_counts_files(spark):
    meta = frame(spark, "media_metadata", [(f"/p{i}", "h", None, b"x") for i in range(5)])
    page = cap.caption_backlog_page(meta, frame(spark, "image_captions", []), n=5).collect()
    assert [(r["hash"], r["abs_filename"], r["has_more_pages"]) for r in page] == [("h", "/p4", True)]


def test_extensions_and_folders(spark):
    tree = frame(spark, "media_tree", [tree_row(p) for p in ("/a/noext", "/a.d/x", "/a/b.")])
    got = {r["abs_filename"]: r["file_type"] for r in reports.file_types(tree).collect()}
    assert got == {"/a/noext": "/a/noext", "/a.d/x": "d/x", "/a/b.": "/a/b."}
    tree = spark.createDataFrame(
        [("/a/b.jpg", 1, 1, "collection", "/a", "b.jpg"), ("/s/m/c/d/x.jpg", 1, 1, "collection", "/s/m/c", "d/x.jpg")],
        frame(spark, "media_tree", []).schema,
    )
    rows = reports.directory_counts(tree).collect()
    assert [r["col_ts_dir"] for r in rows] == ["d", None]


def test_image_search_by_path_without_caption(spark):
    tree = frame(spark, "media_tree", [tree_row(f"{C}/ПТИЦЫ/a.jpg"), tree_row(f"{C}/other/b.jpg"), tree_row(f"{C}/50%_off/c.jpg")])
    images = reports.collection_images(tree, frame(spark, "media_metadata", []), frame(spark, "image_captions", []))
    assert paths(reports.image_search(images)) == [f"{C}/ПТИЦЫ/a.jpg"]
    assert paths(reports.image_search(images, caption_term="zzz", path_term="0%_")) == [f"{C}/50%_off/c.jpg"]


def test_unexpected_files_literal_matching(spark):
    hist = frame(spark, "extension_history", [(T0, "b%k", 3), (T0, "gone", 1), (T0, "JPG", 9), (T0, "/x/noext", 1)])
    tree = frame(spark, "media_tree", [tree_row(p) for p in ("/x/a.b%k", "/x/a.bXk", "/x/noext", "/x/a.jpg")])
    out = {r["file_type"]: r["abs_filenames"] for r in reports.unexpected_files(hist, tree).collect()}
    assert out == {"b%k": ["/x/a.b%k"], "gone": [], "/x/noext": ["/x/noext"]}


# -- captioning ---------------------------------------------------------------------------


def test_caption_request_base64(spark):
    backlog = spark.createDataFrame([("h", bytes(100), "/p")], "hash string, preview binary, abs_filename string")
    conf = spark.createDataFrame([(1, "m", "p")], "id long, model string, prompt string")
    req = json.loads(enrich.caption_requests(backlog, conf).first()["request"])
    assert req == {"model": "m", "prompt": "p", "stream": False, "images": [base64.b64encode(bytes(100)).decode()]}
    assert len(req["images"][0]) == 136


def test_failed_caption_stays_in_backlog(spark, root):
    def failing_on_h2(batch):
        return [(None, "status 500") if h == "h2" else ("ok", None) for h in batch["hash"]]

    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_metadata=[("/p1", "h1", None, b"a"), ("/p2", "h2", None, b"b")],
        caption_configs=[(1, "m", "p")],
        caption_selections=[(T0, 1)],
        file_log=[("/p1", T0, None, None, "h1"), ("/p2", T0, None, None, "h2")],
    )
    wh = Warehouse(spark, f"{root}/wh")
    out = run_caption_update(Inputs(spark, seed=folder, wh=wh), wh, RUN, captioner=failing_on_h2)
    assert [tuple(r)[:3] for r in spark.read.parquet(out["caption_new_rows"]).collect()] == [("h1", 1, "ok")]
    state = Inputs(spark, seed=folder, wh=wh)
    assert paths(cap.caption_backlog(state["media_metadata"], state["image_captions"]), "hash") == ["h2"]
    stamped = {r["abs_filename"]: r["caption_add_ts"] for r in state["file_log"].collect()}
    assert stamped["/p1"] is not None and stamped["/p2"] is None


def test_no_selection_fails(spark, root):
    from mediahouse.plans.captions import NoCaptionConfiguration

    folder = write_folder(spark, tempfile.mkdtemp(dir=root), caption_configs=[(1, "m", "p")])
    wh = Warehouse(spark, f"{root}/wh")
    with pytest.raises(NoCaptionConfiguration):
        run_caption_update(Inputs(spark, seed=folder, wh=wh), wh, RUN, describe_captioner)


# -- distributed positions ----------------------------------------------------------------


def test_global_position_matches_brute_force(spark):
    df = spark.range(0, 5000, 1, numPartitions=7).select(F.sha1(F.col("id").cast("string")).alias("k"))
    got = sorted((r["k"], r["position"]) for r in global_position(df, F.desc("k")).collect())
    keys = sorted((r["k"] for r in df.collect()), reverse=True)
    assert got == sorted((k, i + 1) for i, k in enumerate(keys))


def test_extractor_called_once_per_backlog_path(spark, root):
    from mediahouse.plans.metadata import run_metadata_update

    def extractor(batch):
        # Made-up service replies for the test.
        out = []
        for path in batch["abs_filename"]:
            if "fail" in path:
                out.append((503, None))
            else:
                out.append((200, json.dumps({"hash": "h-" + path[-5:], "exif": {"Image Make": "X"}, "preview": "AAE="})))
        return out

    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(f"{C}/x/{n}.jpg") for n in ("ok1", "ok2", "fail", "done")] + [tree_row(f"{C}/x/big.jpg", size=10**9)],
        media_metadata=[(f"{C}/x/done.jpg", "hd", None, None)],
        file_log=[(f"{C}/x/{n}.jpg", T0, None, None, None) for n in ("ok1", "ok2", "fail", "done")],
    )
    wh = Warehouse(spark, f"{root}/wh")
    out = run_metadata_update(Inputs(spark, seed=folder, wh=wh), wh, RUN, extractor=extractor, partitions=3)
    calls = spark.read.parquet(out["metadata_replies"])
    assert sorted(paths(calls)) == sorted(f"{C}/x/{n}.jpg" for n in ("ok1", "ok2", "fail"))
    stored = {r["abs_filename"]: r for r in wh.table("media_metadata").collect()}
    assert set(stored) == {f"{C}/x/ok1.jpg", f"{C}/x/ok2.jpg", f"{C}/x/done.jpg"}
    assert bytes(stored[f"{C}/x/ok1.jpg"]["preview"]) == b"\x00\x01"
    summary = spark.read.parquet(out["enrich_summary"]).first()
    assert (summary["total"], summary["failed"]) == (3, 1)
    failures = [tuple(r)[:2] for r in spark.read.parquet(out["enrich_failures"]).collect()]
    assert failures == [(f"{C}/x/fail.jpg", "status 503")]
    log = {r["abs_filename"]: r for r in wh.table("file_log").collect()}
    assert log[f"{C}/x/ok1.jpg"]["hash"] == "h-1.jpg" and log[f"{C}/x/fail.jpg"]["metadata_add_ts"] is None


def test_csv_listing_keeps_newlines_and_declared_types(spark, root):
    from mediahouse.sources.tables import LISTING, listing_scan

    rows = [listed(f"{C}/x/line\nbreak.jpg"), listed(f"{C}/x/comma, \"quoted\".JPG", size=7)]
    frame(spark, "listing_collection", rows).coalesce(1).write.option("header", True).csv(f"{root}/csv")
    got = listing_scan(spark, f"{root}/csv", fmt="csv")
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in LISTING]
    assert sorted(r["abs_filename"] for r in got.collect()) == sorted(r[0] for r in rows)


def test_backlog_skip_list(spark):
    from datasets import data_dir
    from mediahouse.plans import metadata as pm

    folder = data_dir("sf0.001")
    full = paths(pm.metadata_backlog(spark, folder))
    skipped = full[:3]
    assert paths(pm.metadata_backlog(spark, folder, skip=skipped)) == full[3:]
    page = pm.metadata_backlog_page(spark, folder, n=2, skip=skipped).collect()
    assert [r["abs_filename"] for r in page] == sorted(full[3:], reverse=True)[:2]


def test_unreachable_services_fail_rows_not_jobs(spark, root):
    from mediahouse.operators.enrich import http_captioner, http_extractor
    from mediahouse.plans.metadata import run_metadata_update

    # Nothing listens on this port: every call is refused.
    url = "http://127.0.0.1:9/"
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(f"{C}/x/a.jpg"), tree_row(f"{C}/x/b.jpg")],
        media_metadata=[(f"{C}/x/b.jpg", "hb", None, b"x")],
        caption_configs=[(1, "m", "p")],
        caption_selections=[(T0, 1)],
        file_log=[(f"{C}/x/a.jpg", T0, None, None, None), (f"{C}/x/b.jpg", T0, None, None, "hb")],
    )
    wh = Warehouse(spark, f"{root}/wh")
    out = run_metadata_update(Inputs(spark, seed=folder, wh=wh), wh, RUN, extractor=http_extractor(url, timeout=2), partitions=2)
    failures = [tuple(r)[:2] for r in spark.read.parquet(out["enrich_failures"]).collect()]
    assert failures == [(f"{C}/x/a.jpg", "status 0")]
    assert paths(wh.table("media_metadata")) == [f"{C}/x/b.jpg"]
    caps = run_caption_update(Inputs(spark, seed=folder, wh=wh), wh, RUN, captioner=http_captioner(url, timeout=2), partitions=2)
    summary = spark.read.parquet(caps["caption_summary"]).first()
    assert (summary["total"], summary["failed"]) == (1, 1)
    assert [r["hash"] for r in spark.read.parquet(caps["caption_results"]).collect()] == ["hb"]
    assert wh.read_path(caps["caption_new_rows"]).count() == 0
