"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
has a raw-content Zstandard dictionary made from labelled documents; the
language whose dictionary gives the fewest bytes wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import in_small_batches

UNKNOWN = "und"

#: Zstandard level and dictionary size of the classifier.
LEVEL, DICTIONARY_BYTES = 7, 1 << 17

#: Longer texts are compressed in pieces.  A dictionary saves about as much in
#: each, so the margin doesn't shrink as texts grow.
PIECE_BYTES = DICTIONARY_BYTES

#: A compressor needs some hundred bytes before it shows what a dictionary
#: saves.  The first words of every text, up to so many characters, therefore
#: count again in two other orders.
REORDERED = 200


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def language_samples(
    docs: DataFrame, per_language: int = 400, max_chars: int = 20_000
) -> dict[str, bytes]:
    """A dictionary's content for each language in ``lang``.

    Learns from a sample of at most about ``per_language`` labelled documents
    for each language, and of no more text than fills its dictionary several
    times.  Of longer documents it takes ``max_chars`` characters from the first
    letter on.  The sample is chosen by a hash of the documents.
    """
    excerpt = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, max_chars)
    fit = docs.filter(
        ~held_out(F.col("doc_id"))
        & F.col("doc_id").isNotNull()
        & F.col("lang").isNotNull()
        & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        F.when(F.length("text") > max_chars, excerpt).otherwise(F.col("text")).alias("text"),
        F.xxhash64("text", "doc_id").alias("draw"),
    )
    enough = F.least(F.lit(per_language) / F.count("*"), F.lit(4 * DICTIONARY_BYTES) / F.sum(F.length("text")))
    share = F.broadcast(fit.groupBy("lang").agg(enough.alias("share")))
    drawn = F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30)
    content: dict[str, dict[str, None]] = {}
    for row in sorted(fit.join(share, "lang").filter(drawn).select("lang", "draw", "text").collect()):
        content.setdefault(row["lang"], {})[row["text"]] = None  # copies count once
    return {
        lang: "\n".join(texts).lower().encode("utf-8", "replace")[:DICTIONARY_BYTES]
        for lang, texts in content.items()
    }


class Classifier:
    """Compressors of all languages."""

    def __init__(self, samples: dict[str, bytes]):
        import zstandard

        self.by_language = {}
        for lang, content in samples.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.by_language[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False
            )

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin.

        The score is the best language's share when every byte more halves a
        language's weight; the margin is the part of the second-best size
        that the best one saves.
        """
        if not text or not self.by_language or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        text = text.lower()
        words = text[:REORDERED].split()
        data = " ".join([*reversed(words), text, *sorted(words)]).encode("utf-8", "replace")
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = sorted(
            (sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in self.by_language.items()
        )
        least = sizes[0][0]
        second = sizes[1][0] if len(sizes) > 1 else 2 * least
        share = 1 / sum(2.0 ** max(least - size, -1000) for size, _ in sizes)
        return sizes[0][1], share, (second - least) / second


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    Reads only ``text``.  A text is rejected if the best language saves less
    than ``min_margin`` of the second-best size, whatever its length; a higher
    margin keeps fewer texts with fewer errors.  Null texts and texts without
    letters are ``und`` with score 0 and rejected.  Ties go to the first
    language by name and, having no margin, are rejected.

    Very long texts are read whole, repeated rows are judged alike, and an empty
    table gives an empty one.  Other columns are kept; those named like the
    three new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = Classifier(shared.value)
        for texts in batches:
            found = pd.DataFrame([of(text) for text in texts], columns=["lang_pred", "lang_score", "margin"])
            narrow = found.pop("margin") < min_margin
            yield found.assign(lang_rejected=narrow | (found["lang_pred"] == UNKNOWN))

    docs = in_small_batches(docs)
    others = docs.drop("lang_pred", "lang_score", "lang_rejected").columns
    return docs.select(F.struct(*others).alias("row"), classify("text").alias("identified")).select("row.*", "identified.*")
