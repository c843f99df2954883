"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut; everything else stays whole.  Pieces are
packed in groups of bounded size, each in one task: a best-fit start is improved by
local search, which moves and exchanges pieces between sequences that have room
left.  Every step raises the sum of squared fills, so full sequences get fuller
until the emptiest ones run dry and are dropped.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import registry
from tokenizers import Tokenizer

from mediahouse.functions.checkpoints import checkpointed

# How the byte-level vocabularies split a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in a row that the rank file's tokenizer surely splits; it breaks down at
# about a million characters.
LONGEST_SPACE = 500_000
# The one special token of the byte-level vocabularies, and its id.
SPECIAL = {"<|endoftext|>": 50256}


def encoding(ranks: str) -> tiktoken.Encoding:
    """Tokenizer of a rank file (base64 token and rank per line).

    It is kept in the tokenizer library's own table, which lives as long as the Python
    process, so a worker loads the file once for all its tasks."""
    loaded = registry.ENCODINGS
    if ranks not in loaded:
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        loaded[ranks] = tiktoken.Encoding(ranks, pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)
    return loaded[ranks]


def _has_long_space(text: str) -> bool:
    return len(text) > LONGEST_SPACE and any(len(m[0]) > LONGEST_SPACE for m in re.finditer(r"\s+", text))


def tokens(text: str, ranks: str, end: int) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers, closed by ``end``.  The special
    token's string in a text gives its id.

    Texts with very long white space are encoded with the same vocabulary's ``.json``
    file, which lies beside the rank file: slower, but without a limit."""
    if _has_long_space(text):
        whole = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
        ids = whole.encode(text, add_special_tokens=False).ids
    else:
        ids = encoding(ranks).encode(text, allowed_special="all")
    ids.append(end)
    return np.array(ids, dtype="<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece: all but the first are full."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def token_pieces(documents: DataFrame, ranks: str, end: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, text_hash`` of every piece of every document."""
    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    )

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        def of(text):
            ids = tokens(text or "", ranks, end)
            return [
                {"start": s, "length": n, "ids_crc32": zlib.crc32(ids[s : s + n].tobytes())}
                for s, n in cut(len(ids), capacity)
            ]

        return pa.array([of(t) for t in texts.to_pylist()], kind)

    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), pieces("text").alias("pieces"))
        .select("doc_id", "text_hash", F.posexplode("pieces").alias("piece", "at"))
        .select("doc_id", "piece", "at.*", "text_hash")
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: the longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    open_rooms = 0  # bit i is set while a bin has i free
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
            bins[chosen].append(piece)
        else:
            free, chosen = capacity, len(bins)
            bins.append([piece])
        free -= length
        if free:
            room[free].append(chosen)
            open_rooms |= 1 << free
    return bins


class LocalSearch:
    """Exchanges between the bins that have room left."""

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int):
        self.capacity = capacity
        fill = np.array([sum(lengths[i] for i in b) for b in bins])
        self.full = [b for b, f in zip(bins, fill) if f == capacity]
        self.pieces = np.array([i for b, f in zip(bins, fill) if f < capacity for i in b], dtype=np.int64)
        under = [len(b) for b, f in zip(bins, fill) if f < capacity]
        self.bin = np.repeat(np.arange(len(under)), under)
        self.length = np.array(lengths, dtype=np.int64)[self.pieces]
        self.fill = fill[fill < capacity]

    def _put(self, piece: int, target: int) -> None:
        self.fill[self.bin[piece]] -= self.length[piece]
        self.fill[target] += self.length[piece]
        self.bin[piece] = target

    def _receives(self, source: int, gain: np.ndarray, target: np.ndarray) -> int | None:
        """The exchange that fills a bin best, if any raises the sum of squared fills."""
        filled = self.fill[target] + gain
        good = (gain > 0) & (filled <= self.capacity) & (filled > self.fill[source]) & (target != source)
        return int(np.argmax(np.where(good, filled, -1))) if good.any() else None

    def improve(self, source: int) -> bool:
        """Move one piece, exchange one for one, or two for one, out of ``source``."""
        own = np.flatnonzero(self.bin == source)
        for piece in own[np.argsort(-self.length[own])]:
            target = self._receives(source, np.full(len(self.fill), self.length[piece]), np.arange(len(self.fill)))
            if target is not None:
                self._put(piece, target)
                return True
        for given in (*((p,) for p in own), *combinations(own, 2)):
            back = self._receives(source, self.length[list(given)].sum() - self.length, self.bin)
            if back is not None:
                target = self.bin[back]
                self._put(back, source)
                for piece in given:
                    self._put(piece, target)
                return True
        return False

    def run(self, patience: int = 30) -> list[list[int]]:
        """Work on the emptiest bins first.  Ends when the pieces could not fit in fewer
        bins, or when ``patience`` bins in a row could not be emptied and no other was."""
        least = -(-int(self.fill.sum()) // self.capacity)
        emptied = True
        while emptied and np.count_nonzero(self.fill) > least:
            emptied, stuck = False, 0
            for source in np.argsort(self.fill, kind="stable"):
                if not self.fill[source]:
                    continue
                while self.fill[source] and self.improve(source):
                    pass
                if self.fill[source]:
                    stuck += 1
                else:
                    emptied, stuck = True, 0
                if stuck == patience or np.count_nonzero(self.fill) == least:
                    break
        order = np.argsort(self.bin, kind="stable")
        edges = np.flatnonzero(np.diff(self.bin[order])) + 1
        return self.full + [p.tolist() for p in np.split(self.pieces[order], edges) if len(p)]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers, none longer than ``capacity`` in total."""
    return LocalSearch(lengths, best_fit(lengths, capacity), capacity).run()


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Each group of about ``group_size`` pieces wastes less than a sequence or two.
    Sequence numbers are unique but not gapless.
    """
    numbered = checkpointed(pieces.withColumn("number", F.monotonically_increasing_id()))
    # A full piece is a sequence by itself.
    whole = numbered.where(F.col("length") == capacity).select(
        *pieces.columns, F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    part = numbered.where(F.col("length") < capacity)
    groups = max(1, -(-part.count() // group_size))
    schema = whole.schema

    def placed(group: pd.DataFrame) -> pd.DataFrame:
        lengths, numbers = group["length"].tolist(), group["number"].tolist()
        sequence, offset = [0] * len(group), [0] * len(group)
        for members in pack(lengths, capacity):
            start = 0
            for i in members:
                sequence[i], offset[i] = numbers[members[0]], start
                start += lengths[i]
        return group.assign(sequence_id=sequence, offset=offset)[schema.names]

    grouped = part.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    return whole.unionByName(grouped.groupBy("group").applyInPandas(placed, schema))


def pack_documents(documents: DataFrame, ranks: str, end: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, text_hash,
    sequence_id, offset``.  ``ranks`` is the path of the tokenizer's rank file on every executor;
    ``end`` closes each document.  Null and empty texts have just that one token.  Repeated
    rows are all packed.  An empty table gives no rows.
    """
    return pack_pieces(token_pieces(documents, ranks, end, capacity), capacity)


def sequence_tokens(documents: DataFrame, packed: DataFrame, ranks: str, end: int = 2) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence of ``pack_documents``.

    Pieces find their text by its document's id and hash, as ids may be null or shared."""

    @F.arrow_udf("array<bigint>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.array([tokens(t or "", ranks, end).astype(np.int64) for t in texts.to_pylist()])

    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    ids = texts.dropDuplicates(["key"]).select("key", ids_of("text").alias("ids"))
    part = F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (
        packed.join(ids, F.struct("doc_id", "text_hash").eqNullSafe(F.col("key")))
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", part.alias("ids")))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"))
    )
