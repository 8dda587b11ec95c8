"""Text expressions: count parsing, normalisation, lexicon scoring and team mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accented vowels folded by normalisation, and what they fold to.
FOLD_FROM = "áéíóú"
FOLD_TO = "aeiou"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str) -> Column:
    """Whole number from a string of digits with optional outer white space, else null."""
    digits = F.regexp_extract(_col(c), r"^\s*([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def normalize(c: Column | str) -> Column:
    """Lower-case, then fold exactly á é í ó ú to plain vowels."""
    return F.translate(F.lower(_col(c)), FOLD_FROM, FOLD_TO)


def count_found(text: Column, terms: Column) -> Column:
    """How many entries of the ``terms`` array occur as substrings of ``text``.

    Each entry counts once however often it occurs; an entry listed twice counts twice.
    """
    return F.size(F.filter(terms, lambda t: text.contains(t)))


def lexicon_score(normalized: Column | str, on_terms: Column, off_terms: Column) -> Column:
    """On-topic entries found minus off-topic entries found; null text scores 0.

    ``normalized`` must already be a column of normalised text (see :func:`normalize`):
    an expression referenced inside the per-term lambda would be re-evaluated per term.
    """
    norm = _col(normalized)
    score = count_found(norm, on_terms) - count_found(norm, off_terms)
    return F.coalesce(score, F.lit(0)).cast("int")


def topic_label(score: Column, on_label: str = "Football", off_label: str = "Non Football") -> Column:
    return F.when(score > 0, F.lit(on_label)).otherwise(F.lit(off_label))


def team_mentioned(lower_text: Column | str, team_name: Column | str) -> Column:
    """1 when any non-empty space-separated word of the team name occurs in the text, case-insensitively.

    ``lower_text`` is a column holding the lower-cased text.
    """
    low = _col(lower_text)
    words = F.filter(F.split(_col(team_name), " "), lambda w: w != "")
    hit = F.exists(words, lambda w: low.contains(F.lower(w)))
    return F.coalesce(hit, F.lit(False)).cast("int")


def sentiment_flags(label: Column | str) -> list[Column]:
    """positive, neutral and negative flags; any other or null label gives 0, 0, 0."""
    c = _col(label)
    return [F.coalesce((c == v), F.lit(False)).cast("int").alias(v)
            for v in ("positive", "neutral", "negative")]
