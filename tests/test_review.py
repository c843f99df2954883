"""Library upkeep jobs, on made-up libraries with expected rows written by hand."""

import tempfile
from datetime import date, datetime, timedelta, timezone

from tables import RUN, T0, T1, listed, tree_row, write_folder

from mediahouse.operators import versions
from mediahouse.operators.reports import image_search
from mediahouse.plans import review
from mediahouse.plans.metadata import metadata_backlog

C, TR = "/srv/media/collection", "/srv/media/trash"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_edited_files_go_back_to_the_backlog(spark, root):
    a, b, c = (f"{C}/x/{n}.jpg" for n in "abc")
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        listing_collection=[listed(a, size=7), listed(a, size=7), listed(b, size=9, snap=T0), listed(b), listed(c, ts=5)],
        media_tree=[tree_row(p) for p in (a, b, c)],
        media_metadata=[(a, "ha", None, None), (b, "hb", None, None)],
    )
    place = f"{root}/upkeep"
    assert rows(review.edited_files(spark, folder, root=place)) == [(a, 7, 1_600_000_000, "ha"), (c, 1000, 5, None)]
    assert rows(review.edited_files(spark, folder, root=place)) == []
    assert rows(metadata_backlog(spark, folder))[0][0] == c


def test_trash_review(spark, root):
    files = {f"{C}/x/a.jpg": "h1", f"{TR}/x/b.jpg": "h1", f"{TR}/x/c.jpg": "h2", f"{TR}/y/d.jpg": "h2"}
    unknown = f"{TR}/z/e.jpg"
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(p) for p in (*files, unknown)],
        media_metadata=[(p, h, None, None) for p, h in files.items()],
    )
    assert rows(review.trash_review(spark, folder)) == [
        (f"{TR}/x/b.jpg", 1000, "h1", 1, False),
        (f"{TR}/x/c.jpg", 1000, "h2", 0, True),
        (f"{TR}/y/d.jpg", 1000, "h2", 0, True),
        (unknown, 1000, None, None, None),
    ]


def test_library_history(spark, root):
    on = lambda month, day=3: datetime(2026, month, day, tzinfo=timezone.utc)
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        file_log=[("a", on(1), on(3), None, "h"), ("b", on(1), None, None, None), ("c", on(3), on(1), on(4), "h")],
        file_deleted_log=[("d", on(4), on(1), None, None, None), ("e", on(1), on(3), None, None, None)],
    )
    assert rows(review.library_history(spark, folder)) == [
        (date(2026, 1, 1), 3, 1, 0, 1, 3, 3),
        (date(2026, 2, 1), 0, 0, 0, 0, 3, 3),
        (date(2026, 3, 1), 2, 1, 0, 0, 4, 2),
        (date(2026, 4, 1), 0, 0, 1, 1, 3, 1),
    ]


def test_new_extensions_reach_the_unexpected_files(spark, root):
    odd = f"{C}/x/a.weird"
    folder = write_folder(spark, tempfile.mkdtemp(dir=root), media_tree=[tree_row(odd)], extension_history=[(T1, "old", 4)])
    place = f"{root}/history"
    for _ in range(2):
        found = {r.file_type: r for r in review.unexpected_files_refresh(spark, folder, root=place).collect()}
        assert set(found) == {"old", "weird"}
        assert found["weird"].abs_filenames == [odd] and found["weird"].cnt == 1
        assert found["weird"].last_seen.timestamp() == RUN.timestamp() and found["old"].cnt == 4


def test_versions_go_on_from_earlier_crawls(spark, root, monkeypatch):
    a, b = f"{C}/x/a.jpg", f"{C}/x/b.jpg"
    crawls = [T1 + timedelta(hours=h) for h in range(5)]
    # What each crawl lists: a changes in the third, b goes and comes back unchanged.
    lists = [[listed(a), listed(b)], [listed(a), listed(a), listed(f"{C}/x/a.txt")], [listed(a, size=7), listed(b)], [listed(b)], [listed(b, ts=5)]]
    rows_of = [(*row, "collection", ts) for ts, listing in zip(crawls, lists) for row in listing]
    place = f"{root}/versions"

    def found(*numbers, at=place):
        folder = write_folder(spark, tempfile.mkdtemp(dir=root), crawls=[(crawls[i],) for i in numbers], crawl_listings=rows_of)
        number = {ts.replace(tzinfo=None): i for i, ts in enumerate(crawls)}
        return sorted((r[0][-5], *r[1:3], number[r.valid_from], number.get(r.valid_to)) for r in review.file_versions(spark, folder, root=at).collect())

    old = 1_600_000_000
    assert found(0) == [("a", 1000, old, 0, None), ("b", 1000, old, 0, None)]
    assert found(0, 1, 2) == [("a", 7, old, 2, None), ("a", 1000, old, 0, 2), ("b", 1000, old, 0, 1), ("b", 1000, old, 2, None)]
    read = []
    monkeypatch.setattr(versions, "file_versions", lambda *args, made=versions.file_versions: read.append(args[1].count()) or made(*args))
    everything = [("a", 7, old, 2, 3), ("a", 1000, old, 0, 2), ("b", 1000, 5, 4, None), ("b", 1000, old, 0, 1), ("b", 1000, old, 2, 4)]
    assert found(0, 1, 2, 3, 4) == everything and found(0, 1, 2, 3, 4) == everything
    assert read == [2]  # only the new crawls, and only once
    # A late crawl is older than others, so the history is made anew.
    late = f"{root}/late"
    assert len(found(0, 2, at=late)) == 3 and found(0, 1, 2, 3, 4, at=late) == everything
    assert read == [2, 2, 5]


def test_events_end_after_a_gap(spark, root):
    taken = {"a": "2026:05:01 22:00:00", "b": "2026:05:02 04:00:00", "c": "2026:05:02 10:00:01", "d": "2026:02:30 10:00:00", "e": "2026-05-01 22:00:00", "f": None}
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(f"{C}/x/{n}.jpg") for n in (*taken, "g")] + [tree_row(f"{TR}/x/a.jpg")],
        media_metadata=[(f"{C}/x/{n}.jpg", n, '{"EXIF DateTimeOriginal": "%s"}' % t if t else None, None) for n, t in taken.items()],
    )
    found = {r.abs_filename[-5]: r[2:] for r in review.photo_events(spark, folder).collect()}
    first, second = (datetime(2026, 5, d, h, 0, s) for d, h, s in ((1, 22, 0), (2, 10, 1)))
    night = (first, datetime(2026, 5, 2, 4), 2)
    assert found == {"a": night, "b": night, "c": (second, second, 1)} | {n: (None, None, None) for n in "defg"}
    short = {r.abs_filename[-5]: r.photos for r in review.photo_events(spark, folder, timedelta(hours=1)).collect()}
    assert short["a"] == short["b"] == 1


def test_folders_with_content_of_their_own(spark, root):
    files = {f"{C}/a/1.jpg": "h1", f"{C}/a/b/2.jpg": "h1", f"{C}/a/b/3.jpg": "h2", f"{C}/ab/4.jpg": "h3", f"{TR}/5.jpg": "h3", f"{C}/a/6.jpg": None}
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=[tree_row(p, size=10) for p in files],
        media_metadata=[(p, h, None, None) for p, h in files.items() if h],
    )
    assert rows(review.folder_review(spark, folder)) == [
        ("/srv", 6, 60, 1, 3),
        ("/srv/media", 6, 60, 1, 3),
        (C, 5, 50, 1, 2),
        (f"{C}/a", 4, 40, 1, 2),
        (f"{C}/a/b", 2, 20, 0, 1),
        (f"{C}/ab", 1, 10, 0, 0),
        (TR, 1, 10, 0, 0),
    ]


def test_search_folds_case_by_character(spark):
    columns = "abs_filename string, rel_filename string, short_filename string, directory string, preview binary, latest_caption string, exif string"
    images = spark.createDataFrame([(str(i), "r", "s", "d", None, c, None) for i, c in enumerate(["BİRD", "ΟΔΟΣ", None])], columns)
    assert [r.abs_filename for r in image_search(images, "bird").collect()] == ["0"]
    assert [r.abs_filename for r in image_search(images, "δοσ").collect()] == ["1"]
