"""Jobs given one root build on what the others published there."""

import tempfile

from tables import RUN, T0, T1, listed, tree_row, write_folder

from mediahouse.plans import reports
from mediahouse.plans.captions import caption_update
from mediahouse.plans.catalog import catalog_sync, new_files
from mediahouse.plans.metadata import metadata_backlog, metadata_update
from mediahouse.sources.warehouse import Warehouse

C = "/srv/media/collection"


def test_jobs_one_by_one_write_only_what_changes(spark, root):
    old, gone, new = (f"{C}/x/{n}.jpg" for n in ("old", "gone", "new"))
    # Made-up replies for the test.
    body = '{"hash": "%s", "exif": null, "preview": "QUJD"}'
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        listing_collection=[listed(old), listed(new)],
        media_tree=[tree_row(old), tree_row(gone)],
        media_metadata=[(gone, "hg", None, None)],
        file_log=[(p, T0, None, None, None) for p in (old, gone)],
        extractor_replies=[(old, 200, body % "ho", T1), (new, 200, body % "hn", T1), (gone, 200, body % "hg", T1)],
        caption_configs=[(1, "model", "prompt")],
        caption_selections=[(T0, 1)],
    )
    place = f"{root}/library"
    assert {r.abs_filename for r in catalog_sync(spark, folder, root=place).collect()} == {old, new}
    assert {r.abs_filename for r in metadata_update(spark, folder, root=place).collect()} == {old, new}
    assert len(Warehouse(spark, place).table_paths("media_metadata_rows")) == 2
    before = Warehouse(spark, place).table_paths("media_metadata_rows")
    assert {r.hash for r in caption_update(spark, folder, root=place).collect()} == {"ho", "hn"}
    # Jobs that only read see the published tables too, or the folder's without a root.
    for job in (new_files, metadata_backlog):
        assert job(spark, folder, root=place).count() == 0 and job(spark, folder).count() == 1, job
    assert reports.library_counts(spark, folder, root=place).first().metadata_total == 2
    catalog_sync(spark, folder, root=place)  # nothing vanished: metadata is not written
    assert Warehouse(spark, place).table_paths("media_metadata_rows") == before
    metadata_update(spark, folder, root=place)  # only appends
    assert Warehouse(spark, place).table_paths("media_metadata_rows")[: len(before)] == before


def test_report_runs_feed_the_unexpected_files_report(spark, root):
    folder = write_folder(spark, tempfile.mkdtemp(dir=root), media_tree=[tree_row(f"{C}/x/odd.qqq")])
    place = f"{root}/library"
    assert reports.unexpected_files(spark, folder, root=place).count() == 0
    reports.mart_refresh(spark, folder, RUN, root=place)
    assert [(r.file_type, r.cnt) for r in reports.latest_extension_counts(spark, folder, root=place).collect()] == [("qqq", 1)]
    assert reports.unexpected_files(spark, folder, root=place).count() == 1
    assert reports.unexpected_files(spark, folder).count() == 0
