"""Field splitting with the semantics of ``String.split`` on a literal separator.

The records handled here come from line-oriented producers that split on a
separator and drop *trailing* empty fields, while keeping inner ones:

* ``"a\\t\\tb\\t\\t"`` -> ``["a", "", "b"]``
* ``"\\ta"``           -> ``["", "a"]``
* ``""``               -> ``[""]`` (an empty line is one empty field)
* ``"\\t\\t"``         -> ``[]``   (a line of only separators has no fields)

Spark's ``split`` keeps trailing empty fields, so the trailing run of separators
is stripped first (anchored with ``\\z`` so a final line break is not special).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def regex_literal(sep: str) -> str:
    """Java regex that matches ``sep`` literally.

    A single non-meta character is passed through unchanged so that the JVM
    takes its fast non-regex split path.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in sep)


def split_fields(col: Column | str, sep: str = "\t") -> Column:
    """Split ``col`` on ``sep`` dropping trailing empty fields (see module doc)."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = regex_literal(sep)
    stripped = F.when(
        c.endswith(sep), F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    ).otherwise(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def is_int32(text: Column) -> Column:
    """True when ``text`` (already trimmed) is a decimal 32-bit signed integer.

    Accepts an optional sign and ASCII digits only, with any number of leading
    zeros; rejects ``7.0``, ``1e3``, empty text and values outside
    [-2147483648, 2147483647]. NULL input gives false.
    """
    sign = F.regexp_extract(text, r"^([+-]?)[0-9]+$", 1)
    shape_ok = text.rlike(r"^[+-]?[0-9]+$")
    digits = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), r"^0+", "")
    magnitude = F.when(digits == "", F.lit(0)).otherwise(
        F.when(F.length(digits) <= 10, digits.try_cast("long"))
    )
    in_range = F.when(sign == "-", magnitude <= 2147483648).otherwise(magnitude <= 2147483647)
    return F.coalesce(shape_ok & in_range, F.lit(False))
