"""Decoding metadata-service replies into typed values, JVM-side.

A reply body is ``{"hash": ..., "exif": {...} or null, "preview": base64 or null}``.
The body is parsed once, with no limit on the length of a preview, and the JSON
type of each field is checked; the EXIF object is then taken as compact JSON
text in its original key order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: alphabet characters, then at most two '=' of padding.  One
# character class with a possessive quantifier is matched iteratively, so a
# large preview costs one pass with no backtracking or recursion.
BASE64_STANDARD = r"^[A-Za-z0-9+/]*+={0,2}\z"


_REPLY = "array<struct<hash variant, exif variant, preview string>>"


def is_standard_base64(text: Column) -> Column:
    """Standard base64 with padding and no line breaks (the empty text included):
    only alphabet characters, at most two ``=`` at the end, and a length that
    is a multiple of 4."""
    return (F.length(text) % 4 == 0) & text.rlike(BASE64_STANDARD)


def _kind(v: Column) -> Column:
    """JSON type name of a variant value: OBJECT..., STRING, VOID (JSON null), ..."""
    return F.schema_of_variant(v)


def decoded_reply(status: Column, body: Column) -> Column:
    """A struct ``hash, exif, preview, error`` for one reply.

    For a usable reply (status 200; body a JSON object whose ``hash`` is a
    non-empty string, ``exif`` an object or null and ``preview`` null or standard
    base64) the three values are set and ``error`` is NULL.  Otherwise the values
    are NULL and ``error`` is ``status <code>`` for a status other than 200, else
    ``malformed``.
    """
    # The null after the body shows that nothing but one value was in it.
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(",null]")), _REPLY, {"maxStringLen": str(2**31 - 1)})
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(1)).isNull() & F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
    reply = F.get(parsed, F.lit(0))
    h, e, preview_text = reply["hash"], reply["exif"], reply["preview"]
    hash_text = F.try_variant_get(h, "$", "string")
    exif_text = F.get_json_object(body, "$.exif")
    # An object with repeated keys has a text but no value.
    exif_null = exif_text.isNull() & (e.isNull() | F.is_variant_null(e))
    preview_null = preview_text.isNull()
    # Numbers and true are read as text too; only they can look like such a preview.
    preview_kind = _kind(F.variant_get(F.try_parse_json(body), "$.preview", "variant"))
    preview_string = F.when(preview_text.rlike(r"^(true|[0-9][0-9eE+]*+)\z"), preview_kind == "STRING").otherwise(True)
    usable = (
        (status == 200)
        & whole
        & (_kind(h) == "STRING")
        & (F.length(hash_text) > 0)
        & (exif_null | _kind(e).startswith("OBJECT"))
        & (preview_null | (is_standard_base64(preview_text) & preview_string))
    )
    usable = F.coalesce(usable, F.lit(False))
    preview_bytes = F.unbase64(preview_text)
    error = F.when(status != 200, F.concat(F.lit("status "), status.cast("string"))).otherwise(
        F.lit("malformed")
    )
    return F.struct(
        F.when(usable, hash_text).alias("hash"),
        F.when(usable, exif_text).alias("exif"),
        F.when(usable, preview_bytes).alias("preview"),
        F.when(~usable, error).alias("error"),
    )


# A JSON string literal (kept as group 1), or whitespace between tokens.  The
# literal is written as an unrolled loop with possessive quantifiers so long
# values are matched iteratively, without backtracking or deep recursion.
_JSON_TOKEN_GAP = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]++'


def compact_json(text: Column) -> Column:
    """JSON text without whitespace between tokens; string contents, key order
    and NULL are kept (``{ }`` becomes ``{}``)."""
    return F.regexp_replace(text, _JSON_TOKEN_GAP, "$1")
