"""Syncing by folder digests finds the same files as comparing all paths."""

import random

import pytest
from pyspark.sql import functions as F

from mediahouse.operators import listing, sync
from mediahouse.plans.catalog import differing
from mediahouse.plans.common import Inputs
from mediahouse.sources.tables import LISTING, TREE

ZONES = ("collection", "archive", "trash")


def _rows(spark, paths, schema):
    """A row per path, with the same size and times."""
    path = F.col("abs_filename")
    own = {"abs_filename": path, "relative_path": path, "type": F.split(path, "/")[1]}
    frame = spark.createDataFrame([(p,) for p in paths], "abs_filename string")
    return frame.select(*(own.get(f.name, F.lit(5)).cast(f.dataType).alias(f.name) for f in schema.fields))


class Tables(Inputs):
    """A catalog and a crawl given as paths."""

    def __init__(self, spark, known, listed):
        crawl = {z: _rows(spark, [p for p in listed if p.startswith(f"/{z}/")], LISTING) for z in ZONES}
        super().__init__(spark, crawl=crawl)
        self.tree = _rows(spark, known, TREE)

    def __getitem__(self, name):
        return self.tree


def _paths(draw, folders=12):
    return {f"/{draw.choice(ZONES)}/f{draw.randrange(folders)}/{draw.randrange(9)}.jpg" for _ in range(200)}


@pytest.mark.parametrize("seed", range(3))
def test_same_changes_as_comparing_all_paths(spark, seed):
    draw = random.Random(seed)
    known = _paths(draw)
    gone = set(draw.sample(sorted(known), 4))
    # As many new files as vanished ones in one folder, a new folder, and rows listed twice.
    swapped = {p.replace(".jpg", "-new.jpg") for p in gone}
    listed = [*(known - gone), *swapped, "/trash/other/1.png", *sorted(known - gone)[:3]]
    t = Tables(spark, known, listed)
    for most in (0, 1000):
        admitted, tree = differing(t, most)
        delta = sync.sync_delta(admitted, tree).collect()
        assert sorted(r.abs_filename for r in delta if r.change == "new") == sorted(swapped | {"/trash/other/1.png"})
        assert {r.abs_filename for r in delta if r.change == "vanished"} == gone
        assert {r[0] for r in sync.new_files(admitted, tree).select("abs_filename").collect()} == swapped | {"/trash/other/1.png"}
        assert {r[0] for r in sync.vanished_files(tree, admitted).collect()} == gone


def test_unchanged_folders_are_left_out(spark):
    known = _paths(random.Random(9))
    same = differing(Tables(spark, known, known))
    assert [rows.count() for rows in same] == [0, 0]
    one = sorted(known)[0]
    admitted, tree = differing(Tables(spark, known, known - {one}))
    folder = one.rsplit("/", 1)[0] + "/"
    assert {r.abs_filename for r in tree.collect()} == {p for p in known if p.startswith(folder)}
    assert admitted.count() == tree.count() - 1


def test_empty_tables(spark):
    files = {"/archive/a/1.jpg", "/trash/b/2.jpg"}
    for known, listed in ((set(), files), (files, set()), (set(), set())):
        admitted, tree = differing(Tables(spark, known, listed))
        assert (admitted.count(), tree.count()) == (len(listed), len(known))
        assert listing.listing_conflicts(admitted, tree).count() == 0
