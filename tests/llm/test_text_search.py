import random
import re

import numpy as np
import pyarrow as pa
from llm_rows import LONG, no_documents, odd_documents

from mediahouse.llm.decontamination import benchmark_passages, find_items, pattern_tables
from mediahouse.llm.passages import remove_repeated_passages, repeats, repeats_within, runs, sentences, without
from mediahouse.llm.personal_data import find_personal_data, luhn, mod97, personal_data, redact, redacted


def _plain_search(text, items, window=10):
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_search_equals_plain_search():
    draw = random.Random(3)
    pick = lambda n: " ".join(draw.choices(["a", "B", "c1", "é", "x-y", "d."], k=n))
    for _ in range(60):
        items = [(i, pick(draw.choice([0, 1, 3, 12, 15]))) for i in range(4)] + [(9, None)]
        parts = [pick(30), items[draw.randrange(4)][1], pick(5)]
        text = " ".join(parts)
        got = find_items(text.encode(), pattern_tables(items, 10))
        assert (got["words"], got["hits"], got["items"]) == _plain_search(text, items)


def test_benchmark_in_parts_gives_the_same(spark):
    docs = odd_documents(spark)
    items = [(1, "quick brown fox jumps over the lazy dog near the river"), (2, "carry old boats"), (2, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    once, parts = (
        benchmark_passages(docs, benchmark, max_bytes=n).select("row.doc_id", "row.text", "found.*").collect()
        for n in (1000, 25)
    )
    assert sorted(once, key=str) == sorted(parts, key=str)
    assert [r["items"] for r in once][:6] == [["1"], ["1"], [], [], [], ["2"]]
    assert once[5].hits == 3 * 4000 and once[0].spans == [(1, 12)]
    # An item without an id is searched for, but there is nothing to call it.
    nameless = spark.createDataFrame([(None, "carry old boats")], "item_id int, text string")
    found = {r.row.doc_id: r.found for r in benchmark_passages(docs, nameless).collect()}
    assert found[6].hits == 3 * 4000 and found[6]["items"] == []
    empty = benchmark.limit(0)
    assert all(r.found.hits == 0 for r in benchmark_passages(docs, empty).collect())
    assert benchmark_passages(no_documents(spark), benchmark).count() == 0


def _plain_spans(text):
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return found


def test_personal_data_equals_plain_patterns():
    draw = random.Random(8)
    # Made-up addresses and numbers; the card numbers are public test numbers.
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", ".5", "256.1.1.1", "4111 1111 1111 1111", "5500-0000-0000-0004",
             "+49 (30) 123-456.78", "+1", "-", " ", "é", "12", "a@b.c@d.e", "0001.02.3.4", "."]
    for _ in range(400):
        text = "".join(draw.choices(parts, k=12))
        got = [(s["kind"], s["start"], s["end"]) for s in find_personal_data(text) if s["kind"] in ("email", "ip", "card", "phone")]
        assert got == _plain_spans(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    kinds = lambda text: [s["kind"] for s in find_personal_data(text)]
    # The account number is the one that the standard's own example uses.
    assert "iban" in kinds("Account: GB82 WEST 1234 5698 7654 32.")
    assert kinds("Social security 123-45-6789") == ["ssn"] and kinds("Sheet 123-45-6789") == []
    assert redact("Write to a@b.org or +49 30 1234567!") == "Write to [EMAIL] or [PHONE]!"


def test_accounts_before_capitals_and_numbers():
    # Example numbers of the account standard.
    spanish, german = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"
    for after in ("", " EUR", " BANK", " 12", " BANK CODE 7", "."):
        assert redact(f"Pay {spanish}{after}") == f"Pay [IBAN]{after}"
        assert redact(f"Pay {spanish.replace(' ', '')}{after}") == f"Pay [IBAN]{after}"
    assert redact(f"{spanish} {german} {spanish}") == "[IBAN] [IBAN] [IBAN]"
    assert redact(f"AB12 CDEF GHIJ {spanish}") == "AB12 CDEF GHIJ [IBAN]"


def test_no_accounts_in_unknown_countries_or_of_other_lengths():
    draw = random.Random(6)
    made = ("XQ" + "".join(draw.choices("0123456789", k=draw.randint(13, 30))) for _ in range(20_000))
    assert not any(s["kind"] == "iban" for code in made for s in find_personal_data(code))
    for digits in range(100):  # one of them fits the check, but Spanish numbers are longer
        assert all(s["kind"] != "iban" for s in find_personal_data(f"ES{digits:02} 2100 0418 4502 0005"))


def test_context_after_a_number_counts():
    # Made-up numbers.
    assert redact("123-45-6789 (SSN)") == "[SSN] (SSN)"
    assert redact("123-45-6789 is my social security number") == "[SSN] is my social security number"
    assert redact("123-45-6789 " + "and so on " * 5 + "SSN").startswith("123-45-6789")


def test_personal_data_in_long_runs_is_fast():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 100_000, "A1" * 100_000, "AB12 " * 60_000):
        find_personal_data(text)


def test_personal_data_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = docs.select("text", personal_data("text").alias("spans"), redacted("text").alias("clean")).collect()
    assert all(r.spans == [] and r.clean == r.text for r in rows)
    assert no_documents(spark).select(redacted("text")).count() == 0


PASSAGE = "Here the long road bends south. Nobody walks it after dark! A lamp burns at the old gate. "


def test_repeated_passage_stays_once(spark):
    rows = [
        (5, "Own start here. " + PASSAGE + "Own end."),
        (2, "Something else. " + PASSAGE.upper() + "Last words of two."),
        (9, PASSAGE + PASSAGE),
        (4, "Nobody walks it after dark! Only one line is shared."),
    ]
    found = {r.doc_id: r for r in remove_repeated_passages(odd_documents(spark, rows)).collect()}
    assert found[2].text == rows[1][1] and found[2].removed == []
    assert found[5].text == "Own start here. Own end." or found[5].text == "Own start here.Own end."
    assert found[9].text.strip() == "" and found[4].text == rows[3][1]


def test_repeats_are_all_places_but_the_first(spark):
    draw = random.Random(3)
    # One hash is in every document; some rows are there twice, and some lack a number.
    rows = [(0, i or None, draw.randrange(5)) for i in range(300)]
    rows += [(draw.randrange(1, 200), draw.randrange(300) or None, draw.randrange(5)) for _ in range(600)]
    rows += rows[::7]
    order = lambda place: (place[0] or 0, place[1])
    expected = []
    for key in {r[0] for r in rows}:
        expected += sorted({r[1:] for r in rows if r[0] == key}, key=order)[1:]
    draw.shuffle(rows)
    sent = []
    for i in range(0, len(rows), 250):
        hashes, ids, places = zip(*rows[i : i + 250])
        for k, known in zip(*repeats_within(pa.array(ids), np.array(places), np.array(hashes))):
            sent.append((ids[k], places[k], hashes[k], bool(known)))
    # The hash that all documents share is left open once per batch.
    assert sum(h == 0 and not known for _, _, h, known in sent) == -(-len(rows) // 250)
    found = repeats(spark.createDataFrame(sent, "doc_id bigint, place bigint, hash bigint, known boolean")).collect()
    assert {tuple(r) for r in found} == set(expected)


def test_long_sentences_count_as_several():
    text = "word " * 40 + "end."
    parts = sentences(text)
    assert [len(w) for _, _, w in parts] == [16, 16, 9]
    assert "".join(text[a:b] for a, b, _ in parts) == text


def _removed(rows):
    """Words that stay of each text when the runs of the first are known."""
    known = set(runs(rows[0], 3, 8)[1])
    for text in rows[1:]:
        places = [place for place, h in zip(*runs(text, 3, 8)) if h in known]
        yield without(text, places, 3, 8)[0].split()


def test_passage_inside_long_sentences_is_found_at_every_offset():
    draw = random.Random(6)
    pick = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    for stop in ("", "."):
        shared = pick(51)
        shared[20] += stop
        texts = [" ".join([*pick(before), *shared, *pick(60)]) for before in (40, *range(70))]
        for before, left in enumerate(_removed(texts)):
            assert len(left) <= before + 60 + 51 - 35
            assert len(set(left) - set(shared)) == before + 60


def test_passage_of_very_short_sentences_is_removed(spark):
    lines = "\n".join(f"item{i}" for i in range(150))
    rows = [(1, lines), (2, lines), (3, "One.\nTwo.\nThree."), (4, "One.\nTwo.\nThree.")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(odd_documents(spark, rows)).collect()}
    assert found == {1: lines, 2: "", 3: rows[2][1], 4: rows[3][1]}
    short = "\n".join(f"item{i}" for i in range(20))
    assert list(_removed([short, short])) == [[]]


def test_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    kept = remove_repeated_passages(docs).collect()
    assert len(kept) == docs.count()
    texts = sorted(((r.doc_id or 0, r.text or "") for r in kept))
    assert (7, "Another text under the same number, which nothing else repeats.") in texts
    assert max(len(t) for _, t in texts) < len(LONG) / 100
    assert remove_repeated_passages(no_documents(spark)).count() == 0
