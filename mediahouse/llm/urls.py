"""Judging URLs by host and path rules with a cascade of Bloom filters.

A Bloom filter answers "listed" for some keys that are not.  When all keys that will
ever be asked are known, a second filter can hold exactly those false positives, a
third the listed keys that the second takes for false positives, and so on until no
key is judged wrongly.  A lookup reads bits only: no join, and no errors.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed

HASHES = 5
BITS_PER_KEY = 12
MOST_BITS = 1 << 27  # 16 MB a filter; with more keys the levels just get more numerous


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _filter_words(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """The filter of ``keys`` as one row with an array of 64-bit words."""
    position = F.explode(F.array(*_positions(F.col("key"), level, bits)))
    set_bits = keys.select(position.alias("at")).select(
        F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bit")
    )
    blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
    words = set_bits.unionByName(blank).groupBy("word").agg(F.expr("bit_or(bit)").alias("bit"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bit"))), lambda w: w["bit"]).alias("words"))


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both have ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        listed = checkpointed(listed.where("key is not null").distinct())
        inside, outside = listed, universe
        while (count := inside.count()) or not self.levels:
            bits = min(MOST_BITS, max(64, -(-count * BITS_PER_KEY // 64) * 64))
            level = len(self.levels)
            self.levels.append((checkpointed(_filter_words(inside, level, bits)), bits))
            wrong = outside.where(self._passes(F.col("key"), level)).distinct()
            if level == 0:
                wrong = wrong.join(listed, "key", "left_anti")
            inside, outside = checkpointed(wrong), inside

    def _passes(self, key: Column, level: int) -> Column:
        words, bits = self.levels[level]
        passes = F.lit(True)
        for at in _positions(key, level, bits):
            word = F.get(words.scalar(), F.floor(at / 64).cast("int"))
            passes &= F.getbit(word, (at % 64).cast("int")) == 1
        return passes

    def contains(self, key: Column) -> Column:
        """Whether ``key``, one of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: host after the first ``://`` up to ``/``, ``?`` or ``#``
    with A-Z lower-cased, path from there up to ``?`` or ``#``.  Both are empty for null
    and for text without ``://``."""
    scheme = F.locate("://", url)
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` (starting and ending with ``/``) and ``verdict``
    (``allow`` or ``block``).  A rule fits its host and all subdomains when the URL's
    path starts with the rule's path; the longest fitting rule wins.  ``rule`` is its
    host and path, and null where none fits: such URLs are not listed and get
    ``default``.  A host and path with both verdicts counts as allowed.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    deepest = rules.select(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("path", "/")) - 1), F.lit(0)),
    ).first()
    # All keys under which a rule could fit a URL, at the rules' depths.
    candidates = []
    for labels in range(1, deepest[0] + 1):
        for depth in range(1, deepest[1] + 1):
            prefix = F.concat(F.substring_index("path", "/", depth), F.lit("/"))
            key = F.concat(F.substring_index("host", ".", -labels), prefix)
            candidates.append(F.when(F.col("path").startswith(prefix), key))
    if not candidates:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = urls.select(F.explode(F.array(*candidates)).alias("key")).where("key is not null")
    keys = rules.select(F.concat("host", "path").alias("key"), "verdict")
    universe = universe.unionByName(keys.select("key"))
    allowed, blocked = (
        FilterCascade(keys.where(F.col("verdict") == v).select("key"), universe) for v in ("allow", "block")
    )
    found = []
    for i in range(len(candidates)):
        key = F.col(f"keys.c{i}")
        verdict = F.when(allowed.contains(key), "allow").when(blocked.contains(key), "block")
        found.append(F.when(verdict.isNotNull(), F.struct(F.length(key).alias("n"), key.alias("rule"), verdict.alias("verdict"))))
    longest = F.greatest(*found) if len(found) > 1 else found[0]
    keyed = urls.withColumn("keys", F.struct(*(c.alias(f"c{i}") for i, c in enumerate(candidates))))
    return keyed.select("page_id", "host", "path", longest.alias("best")).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
