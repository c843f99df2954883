"""Removing passages that repeat across documents.

Texts are split into sentences and every run of several consecutive sentences is
hashed.  A run that occurs anywhere else too is a repeated passage; its first
occurrence stays and the sentences of all others are removed.

Passages may also begin and end inside of sentences.  Runs of ``_RUN`` words are
therefore hashed as well, from the word with the smallest hash among every ``_WINDOW``
neighbours.  The words themselves decide where such runs begin, so any passage of
``_RUN + _WINDOW - 1`` words holds the same run wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_WORD = re.compile(r"\S+")
_LONGEST = 16  # words; longer sentences count as several, so that a run stays short
_RUN, _WINDOW = 35, 16  # words; passages of 50 words are always found
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """``(start, end, words)`` of every sentence that has words; ends are exclusive."""
    found = []
    for match in SENTENCE.finditer(text):
        words = match.group().lower().split()
        if len(words) <= _LONGEST:
            if words:
                found.append((*match.span(), words))
            continue
        starts = [w.start() for w in _WORD.finditer(text, *match.span())][::_LONGEST]
        starts[0] = match.start()
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], match.end()])):
            found.append((start, end, words[i * _LONGEST : (i + 1) * _LONGEST]))
    return found


def _last(sizes: list[int], first: int, length: int, least_words: int) -> int | None:
    """End of the run of at least ``length`` sentences and ``least_words`` words that
    begins with sentence ``first``, or None if the text ends before."""
    end = first + length
    count = sum(sizes[first:end])
    while count < least_words and end < len(sizes):
        count += sizes[end]
        end += 1
    return end if end <= len(sizes) and count >= least_words else None


def word_runs(words: list[str]) -> tuple[list[int], list[int]]:
    """First word, and hash, of the runs of ``_RUN`` words."""
    if len(words) < _RUN:
        return [], []
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    # The smallest of 2, 4, 8 and 16 neighbours; a word starts a run if it is one of them.
    smallest, width = hashes, 1
    while width < _WINDOW:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    most, width = np.concatenate([np.zeros(_WINDOW - 1, np.uint64), smallest, np.zeros(_WINDOW - 1, np.uint64)]), 1
    while width < _WINDOW:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    starts = np.flatnonzero((most == hashes)[: len(words) - _RUN + 1])
    # Sum of the hashes, each times a power that tells its place in the run.
    total = np.zeros(len(starts), np.uint64)
    for i in range(_RUN):
        total = total * _FACTOR + hashes[starts + i]
    return starts.tolist(), total.tolist()


def runs(text: str, length: int, least_words: int) -> tuple[list[int], list[int]]:
    """Place and hash of every run.  The place is twice the number of the first sentence,
    or, for runs of words, twice the number of the first word plus one."""
    # The words of ``sentences``, without looking for where they stand.
    split = map(str.split, SENTENCE.findall(text.lower()))
    parts = [words[i : i + _LONGEST] for words in split for i in range(0, len(words), _LONGEST)]
    lines = [" ".join(words) for words in parts]
    sizes = [len(words) for words in parts]
    places, hashes = [], []
    for i in range(len(parts) - length + 1):
        end = _last(sizes, i, length, least_words)
        if end is None:
            break
        places.append(2 * i)
        hashes.append(_hash("\n".join(lines[i:end])))
    starts, found = word_runs(list(chain.from_iterable(parts)))
    places += [2 * i + 1 for i in starts]
    hashes += found
    # Signed, as Spark has no unsigned numbers.
    return places, [h - (1 << 63) for h in hashes]


def without(text: str, places: list[int], length: int, least_words: int) -> tuple[str, list[dict]]:
    """The text without the runs at ``places``, and the spans removed."""
    parts = sentences(text)
    sizes = [len(words) for _, _, words in parts]
    first = [0, *accumulate(sizes)]
    change = np.zeros(first[-1] + 1, dtype=np.int64)
    for place in places:
        i = place // 2
        start, end = (i, i + _RUN) if place % 2 else (first[i], first[_last(sizes, i, length, least_words)])
        change[start] += 1
        change[end] -= 1
    removed = np.cumsum(change) > 0
    gone: list[dict] = []
    for number, (begin, stop, words) in zip(first, parts):
        inside = removed[number : number + len(words)]
        if not inside.any():
            continue
        starts = [begin, *[w.start() for w in _WORD.finditer(text, begin, stop)][1:]]
        for start, end in compress(zip(starts, [*starts[1:], stop]), inside):
            if gone and gone[-1]["end"] == start:
                gone[-1]["end"] = end
            else:
                gone.append({"start": start, "end": end})
    edges = [0, *(e for span in gone for e in (span["start"], span["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), gone


def repeats_within(ids: pa.Array, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the given runs to go on with, and which of those are known to be repeats,
    as the same run stands earlier, by id and place.  Runs equal in id and place count once."""
    ranks = np.asarray(pc.rank(ids, null_placement="at_start", tiebreaker="dense"), np.int64)
    order = np.lexsort((places, ranks, hashes))
    same_hash = np.diff(hashes[order], prepend=0) == 0
    same_hash[:1] = False
    same_place = same_hash & (np.diff(ranks[order], prepend=0) == 0) & (np.diff(places[order], prepend=0) == 0)
    chosen, known = order[~same_place], same_hash[~same_place]
    # Runs of one text stay together, which makes the shuffle much smaller.
    back = np.argsort(chosen)
    return chosen[back], known[back]


def repeats(runs: DataFrame) -> DataFrame:
    """``doc_id, place`` of every run but the first, by ``doc_id`` and place, of each hash.

    ``runs`` holds ``doc_id, place, hash`` and ``known``, which marks those that
    :func:`repeats_within` found already.  They needn't meet the others of their hash and are
    dealt evenly, so a passage in a large share of all documents makes no large group.
    """
    group = F.when(F.col("known"), F.xxhash64("doc_id", "place")).otherwise(F.col("hash"))
    here = F.struct("doc_id", "place")
    previous = F.lag(here).over(Window.partitionBy("group").orderBy("doc_id", "place"))
    found = runs.select("doc_id", "place", "known", group.alias("group")).withColumn("previous", previous)
    return found.where(F.col("known") | (F.col("previous").isNotNull() & (F.col("previous") != here))).select("doc_id", "place")


def remove_repeated_passages(documents: DataFrame, length: int = 3, least_words: int = 8) -> DataFrame:
    """``doc_id, text, removed`` per row: the text that stays, and the character spans
    cut from the original.

    A passage is repeated if a run of ``length`` consecutive sentences, or as many more
    as hold ``least_words`` words, occurs more than once, in one document or several.
    So is any passage of 50 words, whatever its sentences.  Its first occurrence, by
    ``doc_id`` and place, stays.  Letter case and white space do not count.  Rows equal
    in ``doc_id`` and text are the same document and all stay alike.  Null texts stay null.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, checksums = batch.columns
            starts, hashes = zip(*(runs(t or "", length, least_words) for t in texts.to_pylist())) if len(ids) else ((), ())
            rows = np.repeat(np.arange(len(ids)), [len(s) for s in starts])
            # Place in the text, then checksum, in one sortable number.
            places = np.fromiter(chain.from_iterable(starts), np.int64, len(rows)) << 32
            places += np.asarray(checksums.fill_null(0), np.int64)[rows]
            hashes = np.fromiter(chain.from_iterable(hashes), np.int64, len(rows))
            ids = ids.take(pa.array(rows))
            chosen, known = repeats_within(ids, places, hashes)
            columns = [ids.take(pa.array(chosen)), pa.array(places[chosen]), pa.array(hashes[chosen]), pa.array(known)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "hash", "known"])

    # The checksum tells texts apart that share a doc_id.
    texts = documents.select("doc_id", "text", F.crc32("text").alias("checksum"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    extra = repeats(texts.mapInArrow(found, f"doc_id {id_type}, place bigint, hash bigint, known boolean"))
    cuts = (
        extra.select(
            F.col("doc_id").alias("of"),
            F.col("place").bitwiseAND(0xFFFFFFFF).alias("of_checksum"),
            F.shiftright("place", 32).cast("int").alias("start"),
        )
        .groupBy("of", "of_checksum")
        .agg(F.collect_set("start").alias("starts"))
    )
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    result = pa.struct([("text", pa.string()), ("removed", spans)])

    @F.arrow_udf("struct<text:string,removed:array<struct<start:int,end:int>>>")
    def cleaned(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist())
        kept = (without(t, s, length, least_words) if s else (t, []) for t, s in rows)
        return pa.array([{"text": t, "removed": gone} for t, gone in kept], result)

    same = texts["doc_id"].eqNullSafe(cuts["of"]) & (texts["checksum"] == cuts["of_checksum"])
    return texts.join(cuts, same, "left").select("doc_id", cleaned("text", "starts").alias("kept")).select("doc_id", "kept.*")
