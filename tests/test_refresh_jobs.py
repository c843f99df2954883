"""Refreshes in steps and crawl by crawl, with expected rows written by hand."""

import tempfile
from datetime import timedelta

from tables import RUN, T0, T1, listed, tree_row, write_folder

from mediahouse.plans.refresh import full_refresh, refresh_summary, staged_refresh
from mediahouse.plans.common import Inputs
from mediahouse.sources.warehouse import Warehouse

C = "/srv/media/collection"
# A made-up reply of the metadata service.
BODY = '{"hash": "%s", "exif": null, "preview": %s}'


def library(spark, root, **tables):
    return write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        caption_configs=[(1, "model", "prompt")],
        caption_selections=[(T0, 1)],
        **tables,
    )


def test_steps_show_where_every_file_stands(spark, root):
    old, gone, new, silent = (f"{C}/x/{n}.jpg" for n in ("old", "gone", "new", "silent"))
    folder = library(
        spark,
        root,
        listing_collection=[listed(p) for p in (old, new, silent)],
        media_tree=[tree_row(old), tree_row(gone)],
        media_metadata=[(gone, "hg", None, b"g"), (old, "ho", None, None)],
        file_log=[(gone, T0, None, None, None)],
        extractor_replies=[(new, 200, BODY % ("hn", '"QUJD"'), T1)],
    )
    place = f"{root}/steps"
    for _ in range(2):  # a second run changes nothing
        found = {r[0]: r[1:4] + tuple(t and t.timestamp() for t in r[4:]) for r in staged_refresh(spark, folder, root=place).collect()}
        run = RUN.timestamp()
        assert found == {
            old: ("collection", "ho", False, None, None, None),
            new: ("collection", "hn", True, run, run, run),
            silent: ("collection", None, False, run, None, None),
        }
    full_refresh(spark, folder, root=f"{root}/at_once")
    one, other = (Inputs(spark, seed=folder, wh=Warehouse(spark, p)) for p in (place, f"{root}/at_once"))
    for name in ("media_tree", "media_metadata", "image_captions", "file_log", "file_deleted_log"):
        assert sorted(map(str, one[name].collect())) == sorted(map(str, other[name].collect())), name


def test_history_has_a_row_per_crawl(spark, root):
    a, b, c = (f"{C}/x/{n}.jpg" for n in "abc")
    first, second, third, unfinished = (T1 + timedelta(hours=h) for h in range(4))

    def crawl(ts, *rows):
        return [(*row, "collection", ts) for row in rows]

    tables = dict(
        media_tree=[tree_row(a)],
        file_log=[(a, T0, None, None, None)],
        crawl_listings=crawl(first, listed(a), listed(b), listed(b))
        + crawl(second, listed(b), listed(c, size=1), listed(c, size=2))  # a new path with two sizes
        + crawl(third, listed(b), listed(c))
        + crawl(unfinished, listed(a)),
        extractor_replies=[
            (a, 200, BODY % ("ha", "null"), T0),
            (b, 200, BODY % ("hb", '"QUJD"'), second),
        ],
    )
    place = f"{root}/history"
    folder = library(spark, root, crawls=[(first,), (second,)], **tables)
    begun = [
        (first.timestamp(), False, 1, 0, 1, 1, 0),
        (second.timestamp(), True, None, None, None, None, None),
    ]

    def history(folder):
        return sorted((r[0].timestamp(), *r[1:]) for r in refresh_summary(spark, folder, root=place).collect())

    assert history(folder) == begun
    assert history(folder) == begun
    # Another crawl arrives; a is gone, c is new and unknown to the service.
    folder = library(spark, root, crawls=[(first,), (second,), (third,)], **tables)
    assert history(folder) == [*begun, (third.timestamp(), False, 1, 1, 1, 1, 1)]
