"""Properties checked on generated inputs against plain-Python definitions."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediahouse.functions import paths as P
from mediahouse.operators.listing import MEDIA_EXTENSIONS, is_media_file
from mediahouse.plans.catalog import run_catalog_sync
from mediahouse.plans.common import Inputs
from mediahouse.sources.warehouse import Warehouse
from tables import RUN, T1, listed, tree_row, write_folder

ZONE_ROOTS = {"collection": "/srv/media/collection", "archive": "/srv/media/archive", "trash": "/srv/media/trash"}

# Path pieces chosen to hit the rule's edges: letter case, dots, hidden and
# sidecar names, the excluded folder, non-ASCII letters and spaces.
PIECES = st.sampled_from(
    ["a", "B", ".", "/", "jpg", "JPG", "Jpeg", "heic", "RW2", "mov", "Mp4", "xmp", "avi", "CaptureOne",
     "captureONE", "tree.csv", ".thumbs", "_x", " ", "é", "Ж", "%", "\n", "K", "İ"]
)
PATHS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=60)


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def admitted_in_python(path, size):
    lp = ascii_lower(path)
    return (
        size != 0
        and "/captureone/" not in lp
        and "/." not in path
        and not lp.endswith(".xmp")
        and not path.endswith("/tree.csv")
        and any(lp.endswith("." + e.lower()) for e in MEDIA_EXTENSIONS)
    )


def extension_in_python(path):
    tail = path.rsplit(".", 1)[-1] if "." in path else ""
    return tail if "." in path and tail else path


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(paths=PATHS, sizes=st.lists(st.sampled_from([0, 1, 10**9]), min_size=60, max_size=60))
def test_path_rules_match_python(spark, paths, sizes):
    rows = [(f"/srv/media/collection/{p}", sizes[i]) for i, p in enumerate(paths)]
    df = spark.createDataFrame(rows, "abs_filename string, size long")
    got = df.select(
        "abs_filename",
        "size",
        is_media_file().alias("ok"),
        P.file_extension("abs_filename").alias("ext"),
        P.short_filename("abs_filename").alias("short"),
        P.directory("abs_filename").alias("dir"),
    ).collect()
    for r in got:
        p = r["abs_filename"]
        assert r["ok"] == admitted_in_python(p, r["size"]), p
        assert r["ext"] == extension_in_python(p), p
        assert r["short"] == p.rsplit("/", 1)[-1], p
        assert r["dir"] == p.rsplit("/", 1)[0], p


NAMES = st.lists(st.sampled_from(["a.jpg", "b.JPG", "c.nef", "d.mov", "e.avi", "f.jpg", "g.png"]), unique=True, max_size=5)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    known=st.dictionaries(st.sampled_from(list(ZONE_ROOTS)), NAMES, max_size=3),
    listed_now=st.dictionaries(st.sampled_from(list(ZONE_ROOTS)), NAMES, max_size=3),
)
def test_sync_reaches_the_admitted_listing_and_is_stable(spark, known, listed_now):
    root = tempfile.mkdtemp(prefix="prop-", dir="/tmp")
    tree = [tree_row(f"{ZONE_ROOTS[z]}/d/{n}") for z, names in known.items() for n in names]
    listing = {
        f"listing_{z}": [listed(f"{ZONE_ROOTS[z]}/d/{n}", snap=T1) for n in names] for z, names in listed_now.items()
    }
    folder = write_folder(
        spark,
        tempfile.mkdtemp(dir=root),
        media_tree=tree,
        media_metadata=[(r[0], "h", None, None) for r in tree],
        file_log=[(r[0], T1, None, None, None) for r in tree],
        **listing,
    )
    wh = Warehouse(spark, f"{root}/wh")
    run_catalog_sync(Inputs(spark, seed=folder, wh=wh), wh, RUN)
    catalog = {r[0] for r in wh.table("media_tree").select("abs_filename").collect()}
    admitted = {
        f"{ZONE_ROOTS[z]}/d/{n}"
        for z, names in listed_now.items()
        for n in names
        if admitted_in_python(f"{ZONE_ROOTS[z]}/d/{n}", 1000)
    }
    assert catalog == admitted
    metadata_paths = {r[0] for r in wh.table("media_metadata").select("abs_filename").collect()}
    assert metadata_paths <= catalog
    log_paths = {r[0] for r in wh.table("file_log").select("abs_filename").collect()}
    assert log_paths == catalog
    second = run_catalog_sync(Inputs(spark, seed=folder, wh=wh), wh, RUN)
    again = {r[0] for r in wh.table("media_tree").select("abs_filename").collect()}
    assert again == catalog
    assert wh.read_path(second["sync_delta"]).where(F.col("change").isNotNull()).count() == 0


def decode_in_python(status, body):
    """Plain-Python statement of when a reply is usable, and what it yields."""
    import base64
    import binascii
    import json

    if status != 200:
        return None, None, None, f"status {status}"
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, None, None, "malformed"
    h, e, p = doc.get("hash"), doc.get("exif"), doc.get("preview")
    if not isinstance(h, str) or not h or not (e is None or isinstance(e, dict)):
        return None, None, None, "malformed"
    if p is not None:
        if not isinstance(p, str) or len(p) % 4:
            return None, None, None, "malformed"
        try:
            data = base64.b64decode(p, validate=True)
        except (binascii.Error, ValueError):
            return None, None, None, "malformed"
    else:
        data = None
    return h, e, data, None


# Made-up reply bodies for the test: valid ones, truncated ones and wrong types.
FIELD_VALUES = {
    "hash": st.sampled_from(["abc", "", 12, None, ["x"]]),
    "exif": st.sampled_from([None, {}, {"Image Make": "X", "n": 1}, "text", [1]]),
    "preview": st.sampled_from([None, "", "AAE=", "AAEC", "AA==", "A===", "AAE", "AA\nAA", "!!!!", 5]),
}


@st.composite
def bodies(draw):
    import json

    doc = {k: draw(v) for k, v in FIELD_VALUES.items() if draw(st.booleans()) or k == "hash"}
    text = json.dumps(doc)
    cut = draw(st.sampled_from([None, None, None, 1, len(text) // 2]))
    return text if cut is None else text[:cut]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(replies=st.lists(st.tuples(st.sampled_from([200, 200, 200, 404, 503]), bodies()), min_size=1, max_size=40))
def test_reply_decoding_matches_python(spark, replies):
    import json

    from mediahouse.operators.metadata import decode_replies
    from tables import T0

    rows = [(f"/p{i}", s, b, T0) for i, (s, b) in enumerate(replies)]
    df = spark.createDataFrame(rows, "abs_filename string, status int, body string, received_ts timestamp")
    got = {r["abs_filename"]: r for r in decode_replies(df).collect()}
    for path, status, body, _ in rows:
        h, e, p, err = decode_in_python(status, body)
        r = got[path]
        assert (r["hash"], r["error"]) == (h, err), (body, r)
        assert (json.loads(r["exif"]) if r["exif"] is not None else None) == e, body
        assert (bytes(r["preview"]) if r["preview"] is not None else None) == p, body


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    stored=st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from(["h1", "h2"]), st.sampled_from([None, "{}", '{"a": 1}']),
                              st.sampled_from([None, b"", b"x"])), max_size=6, unique_by=lambda r: r[0]),
    incoming=st.lists(st.tuples(st.sampled_from("abcdefgh"), st.sampled_from(["h1", "h2"]), st.sampled_from([None, "{}", '{"a":1}']),
                                st.sampled_from([None, b"", b"x"])), max_size=6, unique_by=lambda r: r[0]),
)
def test_upsert_is_idempotent(spark, stored, incoming):
    from mediahouse.operators.metadata import metadata_upsert
    from tables import frame

    once = metadata_upsert(frame(spark, "media_metadata", stored), frame(spark, "media_metadata", incoming))
    rows = [tuple(r)[:4] for r in once.collect()]
    twice = metadata_upsert(frame(spark, "media_metadata", rows), frame(spark, "media_metadata", incoming)).collect()
    assert {r["action"] for r in twice} <= {"keep"}
    assert sorted(tuple(r)[:4] for r in twice) == sorted(rows)
    assert {r[0] for r in rows} == {r[0] for r in stored} | {r[0] for r in incoming}
