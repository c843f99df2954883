"""Reading tables from which rows were removed."""

from tables import frame

from mediahouse.operators.reports import metadata_facts
from mediahouse.sources.changes import current_rows, numbered


def test_facts_of_previews_are_taken_before_removed_paths_are_joined(spark):
    # Made-up metadata; b comes back after its removal and d goes twice.
    rows = lambda *names: frame(spark, "media_metadata", [(n, f"h{n}", None, b"picture") for n in names])
    gone = lambda *names: spark.createDataFrame([(n,) for n in names], "abs_filename string")
    stored = numbered(rows("a", "b", "c", "d"), 0).unionByName(numbered(rows("b", "d"), 2))
    removed = numbered(gone("b", "c", "d"), 2).unionByName(numbered(gone("d"), 3))
    assert sorted(map(tuple, current_rows(stored, removed).collect())) == [(n, f"h{n}", None, b"picture") for n in "ab"]

    facts = current_rows(stored, removed, metadata_facts())
    assert sorted(map(tuple, facts.collect())) == [("a", "ha", 7, True), ("b", "hb", 7, True)]
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[: plan.index("Join")]
    assert "length(" not in joined and "preview#" not in joined
