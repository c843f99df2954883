"""Finding benchmark passages in documents: Wu-Manber search over words.

The patterns are the runs of ten consecutive words of every benchmark item.  The
search looks at a block of two words at a time.  A shift table tells how far the
patterns allow it to jump when it sees that block: a block that no pattern holds
skips a whole pattern length.  Only where a block ends a pattern are the patterns
in its bucket compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.checkpoints import checkpointed

# Letters, digits and everything beyond ASCII belong to words; all else separates them.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32
    for b in range(256)
)

_RESULT = pa.struct(
    [
        ("words", pa.int64()),
        ("hits", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)
_SCHEMA = "struct<words:bigint,hits:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.longest), length - end)
            # Patterns with the same suffix are told apart by their first words.
            self.buckets[key][pattern[: self.block]].append((pattern, items))

    def search(self, text: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start of every occurrence, in order, with the items that hold the pattern."""
        length, block, longest, shift = self.length, self.block, self.longest, self.shift
        end, last = length, len(text)
        while end <= last:
            key = tuple(text[end - block : end])
            jump = shift.get(key, longest)
            if jump:
                end += jump
                continue
            start = end - length
            for pattern, items in self.buckets[key].get(tuple(text[start : start + block]), ()):
                if tuple(text[start:end]) == pattern:
                    yield start, items
            end += 1


def pattern_tables(items: Iterable[tuple[object, str | None]], window: int) -> list[PatternTable]:
    """One table per pattern length: ``window`` words, and the whole of shorter items."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words((text or "").encode())
        length = min(window, len(found))
        for i in range(len(found) - length + 1 if found else 0):
            patterns[length][tuple(found[i : i + length])].update([] if item is None else [str(item)])
    return [PatternTable(n, dict(p)) for n, p in sorted(patterns.items())]


def find_items(text: bytes, tables: list[PatternTable]) -> dict:
    """Words of a text, how many lie in a benchmark passage, and which items those are."""
    found = words(text)
    hit, items = np.zeros(len(found), dtype=bool), set()
    for table in tables:
        for start, of in table.search(found):
            hit[start : start + table.length] = True
            items |= of
    spans = []
    if hit.any():
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
        spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
    return {"words": len(found), "hits": int(hit.sum()), "items": sorted(items), "spans": spans}


def _merge(results: list[dict]) -> dict:
    if len(results) == 1:
        return results[0]
    hit = np.zeros(results[0]["words"], dtype=bool)
    for result in results:
        for span in result["spans"]:
            hit[span["start"] : span["end"]] = True
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2).tolist()
    return {
        "words": len(hit),
        "hits": int(hit.sum()),
        "items": sorted({i for r in results for i in r["items"]}),
        "spans": [{"start": a, "end": b} for a, b in edges],
    }


def _search(text: Column | str, items: list[tuple], window: int) -> Column:
    tables: list[PatternTable] = []

    @F.arrow_udf(_SCHEMA)
    def searched(texts: pa.Array) -> pa.Array:
        if items and not tables:
            tables.extend(pattern_tables(items, window))
        return pa.array([find_items(t or b"", tables) for t in texts.cast(pa.binary()).to_pylist()], _RESULT)

    return searched(text)


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, max_bytes: int = 4 << 20
) -> DataFrame:
    """``row, found`` for every row of ``documents`` (``doc_id``, ``text``): the row with all
    its columns, and ``struct<words, hits, items, spans>``.

    ``words`` counts the text's words, ``hits`` those inside any run of ``window``
    consecutive words of an item (an item of fewer words counts whole), ``items``
    lists the items found and ``spans`` the word ranges hit.  Null texts have no
    words; null items match nothing.

    Search tables take some fifty times the memory of their items' texts.  A benchmark
    of more than about ``max_bytes`` is searched part by part, each in its own pass over
    the documents, so that neither a task nor the driver ever holds more than one part.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_bytes))
    row = F.struct("*").alias("row")
    if parts == 1:
        return documents.select(row, _search("text", [tuple(r) for r in items.collect()], window).alias("found"))

    # Rows with equal keys hold equal texts.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    hits = None
    for i in range(parts):
        held = [tuple(r) for r in items.where(part == i).collect()]
        found = documents.select(key, _search("text", held, window).alias("found")).where("found.hits > 0")
        found = checkpointed(found.dropDuplicates(["key"]))
        hits = found if hits is None else hits.unionByName(found)
    hits = hits.groupBy(F.col("key").alias("of")).agg(F.collect_list("found").alias("hits"))

    @F.arrow_udf(_SCHEMA)
    def merged(results: pa.Array) -> pa.Array:
        return pa.array([_merge(r) for r in results.to_pylist()], _RESULT)

    counted = documents.select(row, key, F.array(_search("text", [], window)).alias("counted"))
    results = F.concat("counted", F.coalesce("hits", F.array()))
    return counted.join(hits, counted["key"].eqNullSafe(hits["of"]), "left").select("row", merged(results).alias("found"))
