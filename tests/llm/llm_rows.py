"""Small document tables with odd rows, made up for the tests."""

LONG = "Wide rivers carry old boats. " * 4000

ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today."),
    (2, "The quick brown fox jumps over the lazy dog near the river bank today."),
    (3, None),
    (4, ""),
    (5, " \t\n "),
    (6, LONG),
    (7, "Één grüße 日本語 текст. İstanbul’da\x00 boş!"),
    (7, "Another text under the same number, which nothing else repeats."),
    (None, "A text without a number."),
    (None, None),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today."),
]

# Extra columns that share names with what the operators add.
EXTRA = "score double, row string, rank int, shard int, found string, part int"


def odd_documents(spark, rows=ODD_TEXTS):
    schema = f"doc_id bigint, text string, source string, {EXTRA}"
    return spark.createDataFrame([(i, t, None if i == 3 else "a", *[None] * 6) for i, t in rows], schema)


def no_documents(spark):
    return odd_documents(spark, [])
