"""Camera tags read from the stored EXIF JSON text.

The EXIF document is kept as text and parsed on demand.  One ``json_tuple``
reads all four tags in a single pass over the text; a string value is
returned as is and any other JSON value as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# EXIF keys of the camera body serial number, make, model and shutter count.
BODY_SERIAL = "EXIF BodySerialNumber"
MAKE = "Image Make"
MODEL = "Image Model"
SHUTTER_COUNT = "MakerNote TotalShutterReleases"


def shutter_count(raw: Column) -> Column:
    """The tag text as a 32-bit integer when, after trimming spaces, it is an
    optionally signed run of ASCII digits in range; NULL otherwise, never an error."""
    t = F.trim(raw)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def with_camera_tags(
    df: DataFrame,
    exif: str = "exif",
    names: tuple[str, str, str, str] = ("body_sn", "maker", "model", "shutter_raw"),
) -> DataFrame:
    """Add the serial, make, model and raw shutter-count text of ``exif`` as columns.

    A missing key, a NULL document, ``{}`` or ``{ }`` give NULLs.
    """
    return df.select(
        "*", F.json_tuple(F.col(exif), BODY_SERIAL, MAKE, MODEL, SHUTTER_COUNT).alias(*names)
    )
