"""A refresh of several crawls reads each crawl's listings by themselves."""

import re
from datetime import timedelta

from pyspark.sql import functions as F
from tables import RUN, frame, listed

from mediahouse.plans.refresh import separate_crawls
from mediahouse.sources.tables import ZONES


def test_a_refresh_reads_only_the_files_of_its_crawl(spark, root):
    later, other = RUN + timedelta(microseconds=5), RUN + timedelta(days=1)
    found = {RUN: "ab", later: "bc", other: "d"}
    rows = None
    for ts, names in found.items():
        crawl = frame(spark, "listing_collection", [listed(f"/srv/media/collection/x/{n}.jpg") for n in names])
        crawl = crawl.withColumns({"crawl_ts": F.lit(ts), "type": F.lit("collection")})
        rows = rows.unionByName(crawl) if rows else crawl
    listings = separate_crawls(rows, [RUN, later], f"{root}/crawls")
    for ts in (RUN, later):
        crawl = listings(ts)
        assert {z: sorted(r.abs_filename[-5] for r in crawl[z].collect()) for z in ZONES} == {
            "collection": list(found[ts]), "archive": [], "trash": []}
        assert crawl["collection"].columns == rows.columns
        # Folders of other crawls and zones are left out before anything is read.
        plan = crawl["collection"]._jdf.queryExecution().executedPlan().toString()
        folders = re.search(r"PartitionFilters: \[(.*?)\], ", plan)[1]
        assert "_crawl#" in folders and "_zone#" in folders
