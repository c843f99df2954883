import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from llm_rows import no_documents, odd_documents
from tokenizers import Tokenizer

from mediahouse.llm.packing import cut, pack, pack_documents, sequence_tokens, tokens
from mediahouse.llm.queries import rank_file
from mediahouse.llm.sharding import proportional_shards


def test_tokens_equal_the_published_tokenizer():
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", " don't  stop\n\n", "é日本 ٣٤ ² Ⅷ\x00", "a <|endoftext|> b", "ab" * 5000):
        assert tokens(text, rank_file(), 2).tolist() == [*other.encode(text, add_special_tokens=False).ids, 2]


def test_tokens_of_very_long_white_space():
    short, long = (tokens("a" + " " * n + "b <|endoftext|>", rank_file(), 2).tolist() for n in (400_000, 1_200_000))
    assert short[0] == long[0] and short[-8:] == long[-8:] and len(long) > 2 * len(short)
    assert tokens("\n" * 1_200_000 + "b", rank_file(), 2)[-1] == 2


def test_cut_covers_the_document():
    assert cut(10, 4) == [(0, 2), (2, 4), (6, 4)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(3, 4) == [(0, 3)]


def test_search_beats_best_fit():
    draw = random.Random(1)
    lengths = [draw.randint(200, 400) for _ in range(3000)]
    from mediahouse.llm.packing import best_fit

    bins = pack(lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert all(sum(lengths[i] for i in b) <= 1024 for b in bins)
    assert len(bins) < len(best_fit(lengths, 1024)) and len(bins) < 1.02 * sum(lengths) / 1024
    assert pack([], 8) == [] and pack([3, 3], 8) == [[0, 1]]


def test_packed_documents_round_trip(spark):
    docs = odd_documents(spark, [(i, t) for i, (_, t) in enumerate(odd_documents(spark).select("doc_id", "text").collect())])
    packed = pack_documents(docs, rank_file(), capacity=64).cache()
    rows, whole = packed.collect(), {r.doc_id: tokens(r.text or "", rank_file(), 2) for r in docs.collect()}
    ends = defaultdict(list)
    for r in rows:
        ids = whole[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and len(ids) == r.length
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert sum(r.length for r in rows) == sum(map(len, whole.values()))
    written = {r.sequence_id: r.ids for r in sequence_tokens(docs, packed, rank_file()).collect()}
    for r in rows:
        part = written[r.sequence_id][r.offset : r.offset + r.length]
        assert np.array_equal(part, whole[r.doc_id][r.start : r.start + r.length])
    assert pack_documents(no_documents(spark), rank_file()).count() == 0


def test_sequences_of_odd_rows_are_written_whole(spark):
    # Ids are null or shared, and some rows are repeated.
    docs = odd_documents(spark)
    packed = pack_documents(docs, rank_file(), capacity=64)
    written = sorted(i for r in sequence_tokens(docs, packed, rank_file()).collect() for i in r.ids)
    assert written == sorted(i for r in docs.collect() for i in tokens(r.text or "", rank_file(), 2).tolist())


def test_shards_match_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 200 + [None] * 100
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "doc_id int, source string")
    dealt = proportional_shards(rows, "source", "doc_id", 7).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(1000))
    by = defaultdict(list)
    for r in dealt:
        by[r.shard].append(r)
    assert sorted(by) == list(range(7)) and {len(v) for v in by.values()} <= {142, 143}
    for members in by.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        mixture = Counter(r.source for r in members)
        assert abs(mixture["big"] - 100) <= 1 and abs(mixture["mid"] - 200 / 7) <= 2


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("rank", "SLOT")
    dealt = proportional_shards(docs, "source", "doc_id", 24).select("shard", "slot", "score", "text").collect()
    assert len(dealt) == docs.count() == len({r.shard for r in dealt}) and all(r.slot == 0 for r in dealt)
    assert proportional_shards(no_documents(spark), "source", "doc_id", 24).count() == 0
