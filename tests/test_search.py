"""Searching through the trigram index against the search that reads everything."""

import tempfile
from datetime import timedelta

from tables import T0, T1, frame, tree_row, write_folder

from mediahouse.operators import search
from mediahouse.plans import reports
from mediahouse.plans.common import Inputs
from mediahouse.plans.search import BLOCKS, GRAMS, index_images, indexed_image_search
from mediahouse.sources.warehouse import Warehouse

C = "/srv/media/collection"
# Made-up captions for the test; files beyond them have none or a plain one.
CAPTIONS = ["A Seabird", "BIRDS\nof prey", "", "bi", "50%_off", "İstanbul ΟΔΟΣ", "😀😀 party", "x" * 50_000 + "heron", "bir d", "bbbb"]
TERMS = ["bird", "BIRD", "heron", "птиц", "ПТИЦЫ", "%_o", "i", "", "istan", "οδοσ", "😀😀 p", "bbb", "d\nf", "s\no", "nowhere", "folder 7/"]


def test_index_finds_what_a_full_search_finds(spark, root):
    paths = [f"{C}/{'Птицы' if i == 33 else f'folder {i // 10}'}/{i:03}.jpg" for i in range(200)]
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(p) for p in paths],
        media_metadata=[(p, f"h{i}", None, b"picture") for i, p in enumerate(paths) if i % 7],
        image_captions=[(f"h{i}", 1, CAPTIONS[i // 9] if i % 9 == 1 and i < 90 else "a house", T0) for i in range(0, 200, 1) if i % 5],
    )
    place = f"{root}/library"
    wh = Warehouse(spark, place)
    t = Inputs(spark, seed=folder, wh=wh)
    index_images(t, wh, block_size=10)
    blocks, grams = wh.table(BLOCKS), wh.table(GRAMS)
    assert blocks.groupBy("block").count().where("count = 10").count() == 20

    def same(caption, path):
        want = reports.image_search(spark, folder, caption, path, root=place)
        got = indexed_image_search(spark, folder, caption, path, root=place)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), (caption, path)
        return want.count()

    found = [same(term, term) for term in TERMS]
    assert found[TERMS.index("nowhere")] == 0 and found[TERMS.index("")] == 200 and found[TERMS.index("folder 7/")] == 10
    # Rare terms need few blocks, short ones all.
    assert len(search.blocks_to_read(grams, search.CAPTION, "heron")) <= 1
    assert search.blocks_to_read(grams, search.PATH, "ПТИЦ") == [19] and search.blocks_to_read(grams, search.PATH, "п") is None

    # A new caption makes the index anew, once.
    wh.publish(tables={"image_captions": frame(spark, "image_captions", [("h8", 1, "a heron", T1 + timedelta(days=1))])})
    assert same("heron", "heron") == 1
    made = Warehouse(spark, place).newest(GRAMS)
    assert same("house", "heron") == 0 and Warehouse(spark, place).newest(GRAMS) == made


def test_index_of_no_images(spark, root):
    folder = write_folder(spark, tempfile.mkdtemp(dir=root))
    for _ in range(2):
        assert indexed_image_search(spark, folder, root=f"{root}/library").count() == 0
