"""Searching images through an index that is kept with the tables it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediahouse.operators import reports, search
from mediahouse.plans.common import Inputs, state, warehouse
from mediahouse.plans.reports import search_results
from mediahouse.sources.changes import REMOVED, ROWS_OF
from mediahouse.sources.warehouse import Warehouse

BLOCKS, GRAMS = "image_blocks", "image_trigrams"
_MADE_FROM = (ROWS_OF["media_tree"], ROWS_OF["media_metadata"], REMOVED, "image_captions")


def index_images(t: Inputs, wh: Warehouse, block_size: int = search.BLOCK_SIZE) -> None:
    """Publish the index of the current images, unless the one in ``wh`` is up to date."""
    if wh.published(GRAMS) and wh.newest(GRAMS) > max(map(wh.newest, _MADE_FROM)):
        return
    images = reports.image_facts(t["media_tree"], t["media_metadata"], t["image_captions"])
    with wh.one_commit():
        written = wh.publish(tables={BLOCKS: search.image_blocks(images, block_size)})
        wh.publish(tables={GRAMS: search.block_trigrams(wh.read_path(written[BLOCKS]))})


def indexed_image_search(
    spark: SparkSession, folder: str, caption_term: str = "bird", path_term: str = "птиц", root: str | None = None
) -> DataFrame:
    """The images that ``image_search`` finds, through the index under ``root``.

    The first search after a change of the tables makes the index anew; the ones after
    it read little where a term is rare."""
    wh = warehouse(spark, root, "image_search", folder)
    t = state(spark, folder, wh, root)
    index_images(t, wh)
    found = search.indexed_image_search(wh.table(BLOCKS), wh.table(GRAMS), caption_term, path_term)
    return search_results(found, t["media_metadata"])
