"""Errors of files that the metadata service gave no usable reply for."""

from tables import RUN, T0, frame

from mediahouse.operators import metadata as md


def test_usable_replies_are_left_out_before_failed_paths_are_joined(spark):
    # Made-up replies: b failed twice, c was never answered, and x isn't waiting.
    usable = '{"hash": "h", "exif": null, "preview": null}'
    replies = frame(
        spark,
        "extractor_replies",
        [("a", 200, usable, T0), ("b", 500, "down", T0), ("b", 404, None, RUN), ("x", 500, None, T0)],
    )
    backlog = spark.createDataFrame([(n,) for n in "abc"], "abs_filename string")
    failures = md.enrich_failures(backlog, backlog.where("abs_filename = 'a'"), replies)
    found = {r.abs_filename: (r.error, r.received_ts is None) for r in failures.collect()}
    assert found == {"b": ("status 404", False), "c": ("no reply", True)}

    plan = failures._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "body#" in line and ("LogicalRDD" in line or "Relation" in line))
    first_join = [line for line in plan[:scan] if "Join" in line][-1]
    assert "_word#" in first_join
