"""Tokenizing and decoding as Column expressions.

Word counts split lines the way Java's ``line.split("\\\\s+")`` does:

* separators are runs of the six ASCII whitespace characters space, tab,
  ``\\n``, ``\\x0B``, ``\\f`` and ``\\r`` (no-break and other Unicode spaces
  stay inside words);
* a leading run yields one empty token ``""`` first;
* trailing empty pieces are dropped, so ``""`` yields ``[""]`` and a
  whitespace-only line yields no token at all.

Spark's ``split`` keeps trailing empty pieces, so trailing whitespace is
stripped first and whitespace-only lines map to an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate words (Java's \s).
WS_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """The tokens of ``line`` as ``array<string>`` (null for a null line)."""
    text = _col(line)
    return F.when(
        text.rlike(rf"\A{WS_CLASS}+\z"), F.array().cast("array<string>")
    ).otherwise(
        F.split(F.regexp_replace(text, rf"{WS_CLASS}+\z", ""), rf"{WS_CLASS}+", -1)
    )


def utf8_text(data: Column | str) -> Column:
    """Decode UTF-8 bytes; each maximal invalid subsequence becomes U+FFFD.

    Null stays null, valid text (including ``\\r`` and ``""``) is unchanged.
    """
    return F.make_valid_utf8(_col(data).cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of ``text``."""
    return F.encode(_col(text), "UTF-8")


def key_before_first_comma(line: Column | str) -> Column:
    """Text before the first comma: the whole line if there is none."""
    return F.substring_index(_col(line), ",", 1)
