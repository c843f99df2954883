"""The report of files whose content is held several times."""

from tables import RUN, frame, tree_row, write_folder

from mediahouse.operators import metadata as md
from mediahouse.operators import reports
from mediahouse.plans.common import Changes, Inputs
from mediahouse.plans.reports import run_mart_refresh
from mediahouse.sources.warehouse import Warehouse

C = "/srv/media/collection"


def test_previews_of_files_without_duplicates_are_left_out_before_the_join(spark, root, monkeypatch):
    # Made-up metadata: the first two files hold the same content, as does a third outside the catalog.
    names = [f"{C}/x/{i}.jpg" for i in range(2000)]
    rows = [(n, f"h{max(i, 1)}", None, b"picture %d" % i) for i, n in enumerate(names)]
    folder = write_folder(
        spark, root, media_tree=[tree_row(n) for n in names], media_metadata=[*rows, (f"{C}/old.jpg", "h1", None, None)]
    )
    expected = {(names[0], b"picture 0", 2), (names[1], b"picture 1", 2), (f"{C}/old.jpg", None, 2)}
    joined = []
    monkeypatch.setattr(reports, "with_previews", lambda *args: joined.append(args[1]) or md.with_previews(*args))
    found = lambda report: {(r.abs_filename, r.preview and bytes(r.preview), r.cnt) for r in report.collect()}

    wh = Warehouse(spark, f"{root}/wh")
    t = Inputs(spark, seed=folder, wh=wh)
    for removed in ("none.jpg", "5.jpg"):  # the second time the metadata comes from the warehouse
        assert found(wh.read_path(run_mart_refresh(t, wh, RUN)["collection_duplicates"])) == expected
        assert joined.pop().count() < 20
        changes = Changes(t, wh.new_commit())
        changes.remove(spark.createDataFrame([(f"{C}/x/{removed}",)], "abs_filename string"))
        changes.append("media_metadata", frame(spark, "media_metadata", [(f"{C}/{removed}", "new" + removed, None, b"picture")]))
        wh.publish(**changes.frames())

    assert found(reports.collection_duplicates(t["media_tree"], t["media_metadata"])) == expected
    assert joined.pop().count() < 20
