"""Text helpers: width folding, word tokens, HTML paragraph text, bit strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms U+FF01..U+FF5E and the ideographic space U+3000, with their ASCII twins
# 33..126 and the plain space, in the same order.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def to_halfwidth(c: Column) -> Column:
    return F.translate(c, FULL_WIDTH, HALF_WIDTH)


def to_fullwidth(c: Column) -> Column:
    return F.translate(c, HALF_WIDTH, FULL_WIDTH)


def word_tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(c, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def term_tokens(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{Nd}_]+"), 0)


def count_ones(c: Column) -> Column:
    """Number of '1' characters of a bit string such as a day-activity mask."""
    return (F.length(c) - F.length(F.regexp_replace(c, "1", ""))).cast("int")


def remove_words(tokens: Column, stop_words) -> Column:
    """Token array without the given stop words (order and repeats of the rest kept)."""
    words = list(stop_words or [])
    if not words:
        return tokens
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def strip_separators(c: Column) -> Column:
    """Text with every run of white space, '~' and ':' removed (field separators of the
    tagged-token and line formats)."""
    return F.regexp_replace(c, r"[\s~:]+", "")


def tagged_words(c: Column, drop_tags=("w", "e", "m", "p"), drop_short_tag: str | None = "a") -> Column:
    """Words of a 'word:tag~word:tag' text, without words whose tag is in ``drop_tags``
    (punctuation, interjections, numerals, prepositions by default) and without one-character
    words tagged ``drop_short_tag`` (adjectives by default)."""
    pairs = F.transform(F.filter(F.split(c, "~"), lambda t: t != ""),
                        lambda t: F.struct(F.substring_index(t, ":", 1).alias("w"),
                                           F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", -1))
                                           .otherwise(F.lit("")).alias("tag")))
    tags = F.array(*[F.lit(t) for t in drop_tags]) if drop_tags else F.array().cast("array<string>")
    short = F.lit(drop_short_tag)
    keep = F.filter(pairs, lambda p: (p["w"] != "") & ~F.array_contains(tags, p["tag"])
                    & ~((F.length(p["w"]) == 1) & p["tag"].eqNullSafe(short)))
    return F.transform(keep, lambda p: p["w"])


def jaccard_distance(a: Column, b: Column) -> Column:
    """1 - |a n b| / |a u b| of two arrays taken as sets; 1 when they share nothing or are
    both empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.lit(1.0) - inter / union)
