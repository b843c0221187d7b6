"""Feature names, repeatable hashed draws and the three binarisation rules.

Everything here returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 37 phonological feature columns of the segments table, in table order.
FEATURES: list[str] = [
    "tone", "stress", "syllabic", "short", "long", "consonantal", "sonorant", "continuant",
    "delayedRelease", "approximant", "tap", "trill", "nasal", "lateral", "labial", "round",
    "labiodental", "coronal", "anterior", "distributed", "strident", "dorsal", "high", "low",
    "front", "back", "tense", "retractedTongueRoot", "advancedTongueRoot",
    "periodicGlottalSource", "epilaryngealSource", "spreadGlottis", "constrictedGlottis",
    "fortis", "raisedLarynxEjective", "loweredLarynxImplosive", "click",
]

# What the strict rule can map.
STRICT_VALUES = {"+": 1.0, "1": 1.0, "-": 0.0, "0": 0.0}

_TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, tag: str, *parts: str | Column) -> Column:
    """A repeatable draw in (0, 1) from the seed, a purpose tag and the given parts.

    The parts are joined with ``|`` after the seed and tag, hashed with MD5, and the first
    32 bits are mapped to ``(h + 0.5) / 2**32``. The value depends only on the row's own
    columns, so it is the same under any partitioning, task retry or executor loss; that
    is what makes every split, shard and resample in this library repeatable.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_col(p).cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_POW_32)


def binarize_strict(c: str | Column) -> Column:
    """``+`` and ``1`` give 1.0, ``-`` and ``0`` give 0.0, anything else (untrimmed) is null."""
    values = F.create_map(*(F.lit(x) for pair in STRICT_VALUES.items() for x in pair))
    return values[_col(c)]


def binarize_coerce(c: str | Column) -> Column:
    """``+`` gives 1.0, ``-`` gives 0.0, numeric text keeps its value, all else gives 0.0."""
    c = _col(c)
    # a plain cast would also take Java's type suffixes, as in "1d"
    number = F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))
    return (
        F.when(c == "+", F.lit(1.0))
        .when(c.isin("-", "0"), F.lit(0.0))
        .otherwise(F.coalesce(F.nanvl(number, F.lit(0.0)), F.lit(0.0)))
    )


def binarize_leading_sign(c: str | Column) -> Column:
    """Text starting with ``+`` gives 1.0; other non-empty text gives 0.0; empty or null stays null."""
    c = _col(c)
    return (
        F.when(c.startswith("+"), F.lit(1.0))
        .when(F.length(c) > 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


_RULES = {
    "strict": binarize_strict,
    "coerce": binarize_coerce,
    "leading_sign": binarize_leading_sign,
}


def binarize(c: str | Column, rule: str) -> Column:
    """Apply the named rule: ``strict``, ``coerce`` or ``leading_sign``."""
    try:
        return _RULES[rule](c)
    except KeyError:
        raise ValueError(f"unknown binarisation rule {rule!r}; use one of {sorted(_RULES)}") from None


def binarize_all(cols: Sequence[str], rule: str) -> Column:
    """The values of all ``cols`` under the named rule, as one array.

    The rule is compiled once and applied to every cell. One expression for each of many columns would make a
    method too long for the JVM to compile, which then interprets it for every row.
    """
    return F.transform(F.array(*cols), lambda c: binarize(c, rule))
