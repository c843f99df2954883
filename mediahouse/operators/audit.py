"""Counting violations of the warehouse's declared constraints.

Parquet tables enforce no key, NOT NULL or reference, so the audit reports
them: one row per (table, rule), zero included.  Each count is a single
aggregation over its table; the rows are unioned into one small result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.sources.tables import KEYS, SCHEMAS

AUDITED = (
    "media_tree",
    "media_metadata",
    "image_captions",
    "caption_configs",
    "caption_selections",
    "file_log",
    "file_deleted_log",
)

# (table, column) -> (target table, target column)
REFERENCES = {
    ("media_metadata", "abs_filename"): ("media_tree", "abs_filename"),
    ("caption_selections", "caption_conf_id"): ("caption_configs", "id"),
}


def _row(table: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def _any_null(columns) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def key_and_null_violations(df: DataFrame, key: tuple[str, ...], required: list[str]) -> DataFrame:
    """One pass per table: ``key_violations`` (rows whose key occurs more than once
    or has a NULL part) and ``null_violations`` (rows with a NULL in a required
    column).  Rows are first counted per key value, so a key held by many rows
    is combined map-side."""
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_any_null(required)).alias("nulls")
    )
    bad_key = (F.col("n") > 1) | _any_null(key)
    return per_key.agg(
        F.coalesce(F.sum(F.when(bad_key, F.col("n"))), F.lit(0)).alias("key_violations"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_violations"),
    )


def not_null_violations(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    return df.agg(F.count_if(_any_null(required)).alias("violations"))


def reference_violations(df: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Non-NULL values of ``column`` missing from ``target_column`` of ``target``."""
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    keys = target.select(F.col(target_column).alias("_v"))
    return values.join(keys, "_v", "left_anti").agg(F.count(F.lit(1)).alias("violations"))


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations`` for the key, not-null and reference rules.

    Captions of vanished content and unknown caption configurations are allowed
    and not reported.
    """
    parts: list[DataFrame] = []
    for name in AUDITED:
        df = tables[name]
        required = [f.name for f in SCHEMAS[name].fields if not f.nullable]
        if name in KEYS:
            counts = key_and_null_violations(df, KEYS[name], required)
            # both rules come out of the one aggregate, so the table is read once
            rules = F.explode(
                F.array(
                    F.struct(F.lit("key").alias("rule"), F.col("key_violations").alias("violations")),
                    F.struct(F.lit("not_null").alias("rule"), F.col("null_violations").alias("violations")),
                )
            )
            parts.append(
                counts.select(rules.alias("r")).select(
                    F.lit(name).alias("table_name"), "r.rule", F.col("r.violations").cast("long").alias("violations")
                )
            )
        else:
            parts.append(_row(name, "not_null", not_null_violations(df, required)))
    for (name, column), (target, target_column) in REFERENCES.items():
        parts.append(_row(name, "reference", reference_violations(tables[name], column, tables[target], target_column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
