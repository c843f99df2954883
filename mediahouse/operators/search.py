"""A trigram index for finding images by a piece of their caption or path.

Images are stored in the order of their paths, in blocks of some thousand.  The index
says which blocks hold which runs of three characters.  A text can only hold a term if it
holds all of the term's trigrams, so a search reads the blocks that have them all and
tests their images exactly.  The index is much smaller than the texts, since a trigram
counts once per block however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediahouse.functions.ranking import global_position
from mediahouse.operators.reports import folded, image_search

BLOCK_SIZE = 10_000  # images
WIDTH = 3  # characters

# The texts that are searched.
CAPTION, PATH = "latest_caption", "rel_filename"


def trigrams(text: Column) -> Column:
    """Distinct runs of three characters of ``text``, ignoring case.  Null and short texts have none."""
    characters = F.regexp_extract_all(F.coalesce(folded(text), F.lit("")), F.lit("(?s)."), F.lit(0))
    # Shifted copies side by side; at the end one is missing, which makes the run null.
    runs = characters
    for start in range(2, WIDTH + 1):
        runs = F.zip_with(runs, F.slice(characters, start, F.size(characters)), lambda run, after: F.concat(run, after))
    return F.array_distinct(F.filter(runs, lambda run: run.isNotNull()))


def image_blocks(images: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``images`` in the order of their paths, with the number of their ``block``."""
    placed = global_position(images, "abs_filename")
    return placed.withColumn("block", F.floor((F.col("position") - 1) / block_size)).drop("position")


def block_trigrams(blocks: DataFrame) -> DataFrame:
    """``field, gram, block``: which blocks hold a trigram in captions or in paths."""
    fields = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in (CAPTION, PATH))))
    texts = blocks.select("block", fields.alias("of")).select("block", "of.field", "of.text").where("text is not null")
    found = texts.select("field", F.explode(trigrams(F.col("text"))).alias("gram"), "block").distinct()
    # In order, so that looking up a few trigrams skips most of the table.
    return found.repartitionByRange("field", "gram", "block").sortWithinPartitions("field", "gram", "block")


def blocks_to_read(grams: DataFrame, field: str, term: str) -> list[int] | None:
    """Blocks that may hold ``term`` in ``field``; None if the term is too short to tell."""
    wanted = grams.sparkSession.range(1).select(trigrams(F.lit(term))).first()[0]
    if not wanted:
        return None
    having = grams.where((F.col("field") == field) & F.col("gram").isin(wanted)).groupBy("block").count()
    return [row["block"] for row in having.where(F.col("count") == len(wanted)).collect()]


def indexed_image_search(blocks: DataFrame, grams: DataFrame, caption_term: str, path_term: str) -> DataFrame:
    """What :func:`image_search` finds in all images, read from the blocks that may hold it."""
    read = [blocks_to_read(grams, CAPTION, caption_term), blocks_to_read(grams, PATH, path_term)]
    if None not in read:
        blocks = blocks.where(F.col("block").isin(sorted({*read[0], *read[1]})))
    return image_search(blocks, caption_term, path_term).drop("block")
