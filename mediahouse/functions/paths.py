"""Column expressions over file paths.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Paths are compared and split as exact strings: no trimming,
no Unicode normalization, and only ASCII letters are folded where a rule is
case-insensitive.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def short_filename(c: ColumnOrName) -> Column:
    """Text after the last ``/`` (empty if the path ends in ``/``, whole text if none)."""
    return F.substring_index(_col(c), "/", -1)


def directory(c: ColumnOrName) -> Column:
    """Text before the last ``/``; the whole text when there is no ``/``."""
    p = _col(c)
    cut = F.length(p) - F.length(short_filename(p)) - F.lit(1)
    return F.when(F.instr(p, "/") == 0, p).otherwise(F.substring(p, F.lit(1), cut))


def last_dot_part(c: ColumnOrName) -> Column:
    """Text after the last ``.``; the whole text when there is no ``.``."""
    return F.substring_index(_col(c), ".", -1)


def file_extension(c: ColumnOrName) -> Column:
    """Extension as the reports count it: the text after the last ``.`` when it is
    non-empty, otherwise (no ``.`` or a trailing ``.``) the whole path.  It may
    contain ``/`` (``/a.d/x`` gives ``d/x``); letter case is kept."""
    p = _col(c)
    ext = last_dot_part(p)
    return F.when(ext == "", p).otherwise(ext)


def upper_kind(c: ColumnOrName) -> Column:
    """Upper-cased text after the last ``.`` of a relative path, used to tell images
    from videos; the whole path when it has no ``.``."""
    return F.upper(last_dot_part(c))


def path_element(c: ColumnOrName, index: int) -> Column:
    """1-based element of the path split on ``/``; element 1 is the empty text before
    a leading ``/``.  NULL when the path has fewer elements."""
    return F.try_element_at(F.split(_col(c), "/"), F.lit(index))


def dot_suffixes(c: ColumnOrName) -> Column:
    """Every text that follows some ``.`` of the path, through to its end.

    A path ends in ``'.' + x`` exactly when ``x`` is one of these, which turns a
    "path ends with .x" match against a table of ``x`` values into an equi-join.
    """
    p = _col(c)
    parts = F.split(p, r"\.", -1)
    n = F.size(parts)
    # the suffix after the i-th dot is parts[i+1 ..] joined with '.'
    suffixes = F.transform(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."),
    )
    return F.when(n >= 2, suffixes).otherwise(F.array().cast("array<string>"))


def folders_above(c: ColumnOrName) -> Column:
    """Every folder that a path lies in, the outermost first: the non-empty texts before
    each ``/``."""
    parts = F.split(_col(c), "/", -1)
    depth = F.greatest(F.size(parts) - 1, F.lit(1))
    above = F.transform(F.sequence(F.lit(1), depth), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(F.size(parts) > 1, F.filter(above, lambda f: f != "")).otherwise(F.array().cast("array<string>"))
