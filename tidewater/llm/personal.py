"""Personal data in texts, with labelers that vote and learn from each other.

Patterns find addresses, card and phone numbers that are certain by their
form.  Less certain candidates are judged by labelers (form, word lists,
neighbouring words) that may vote for, against, or not at all.  Expectation
maximisation estimates how reliable each labeler is from how they agree over
the whole corpus, and its verdicts train the classifier that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import in_small_batches, stored

KINDS = ["email", "ip", "card", "phone", "name"]
EMAIL, IP, CARD, PHONE, NAME = range(5)

SPAN = "struct<kind:int,start:int,end:int>"
FOUND = f"base array<{SPAN}>, likely array<struct<kind:int,start:int,end:int,cell:string>>"

# Lookbehinds keep long runs of digits or letters from being tried again at every character.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Candidates that form alone doesn't settle.
SPELLED_AT = re.compile(r"[\[(] ?(?:at|AT|@) ?[\])]")
SPELLED_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(] ?(?:dot|DOT) ?[\])]) ?[A-Za-z0-9-]+)+")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])")
TITLED = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? [A-Z]\w+(?: [A-Z]\w+)?")

FIRST_NAMES = frozenset("anna ben carlos claire david elena emma hans hugo james jean john juan julia karl laura louis luis maria marie mary michael paul peter pierre robert sarah sofia thomas".split())
MAIL_ENDS = frozenset("com org net edu gov io de fr es uk eu".split())
FOR = re.compile(r"(?i)\b(?:call|phone|tel|mobile|fax|contact|mail|email|write|reach|telefon|anruf|teléfono|téléphone|name|signed|regards)\b")
AGAINST = re.compile(r"(?i)\b(?:version|isbn|order|invoice|page|section|figure|price|total|id|no|code)\b|[$€%#]")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what is personal data by its form, in order.

    E-mail addresses, IP addresses with parts up to 255, card numbers of 16
    to 19 digits with a valid check digit, and international phone numbers
    of 8 to 15 digits.  Each kind is searched from left to right without
    overlaps; offsets count characters.
    """
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append((EMAIL, start, free := m.end()))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((IP, *m.span()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((CARD, *m.span()))
    if "+" in text:
        for m in INTERNATIONAL.finditer(text):
            if 8 <= sum(map(str.isdecimal, m[0])) <= 15:
                found.append((PHONE, *m.span()))
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may be personal data but need a judgement."""
    for m in SPELLED_AT.finditer(text):
        start = m.start() - (text[m.start() - 1 : m.start()] == " ")
        end = start
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        if start < end and (domain := SPELLED_DOMAIN.match(text, m.end())):
            yield EMAIL, start, domain.end()
    for m in LOCAL_PHONE.finditer(text):
        yield PHONE, *m.span()
    for m in TITLED.finditer(text):
        yield NAME, *m.span()


def votes(text: str, kind: int, start: int, end: int) -> str:
    """The labelers' votes (``+``, ``-`` or ``0``) and the span's features.

    Labelers: strict form, word list, words before, signs of something else.
    The cell of kind, votes and features is all that the models see of a
    span, so the corpus is summarised by counts of a few thousand cells.
    """
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = sum(map(str.isdecimal, span))
    words = re.findall(r"\w+", span.lower())
    if kind == PHONE:
        form, listed = "+" if 9 <= digits <= 12 else "-", "+" if span[0] in "(0" else "0"
    elif kind == EMAIL:
        form, listed = "+", "+" if words[-1] in MAIL_ENDS else "-"
    else:
        form, listed = "0", "+" if FIRST_NAMES.intersection(words) else "0"
    near = "+" if FOR.search(before) else "0"
    other = "-" if AGAINST.search(before) else "0"
    shape = f"{min(len(span) // 8, 4)}{int('-' in span)}{int(text[end : end + 1].isalpha())}"
    return f"{kind}{form}{listed}{near}{other}{shape}"


def find_spans(text: Column) -> Column:
    """``base`` spans and ``likely`` candidates beside them, for each text."""

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            base = base_spans(value)
            taken, likely = sorted(s[1:] for s in base), []
            starts = np.array([s for s, _ in taken], dtype=np.int64)
            reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
            for kind, start, end in candidates(value):
                before = int(np.searchsorted(starts, end))
                if not before or reach[before - 1] <= start:
                    likely.append((kind, start, end, votes(value, kind, start, end)))
            rows.append(
                (
                    [dict(zip(("kind", "start", "end"), s, strict=True)) for s in base],
                    [dict(zip(("kind", "start", "end", "cell"), s, strict=True)) for s in likely],
                )
            )
        return pd.DataFrame(rows, columns=["base", "likely"])

    return find(text)


def reliabilities(cells: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a cell's spans are personal data, by labeler agreement.

    Expectation maximisation over two classes: every labeler has its own
    chances of each vote for real and for false spans.
    """
    ballots = np.array([["-0+".index(v) for v in cell[1:5]] for cell in cells])
    real = 1 / (1 + np.exp(-(ballots - 1).sum(1).astype(float)))  # a plain majority to begin with
    for _ in range(rounds):
        chance = np.zeros((len(cells), 2))
        for side, weight in enumerate((counts * (1 - real), counts * real)):
            chance[:, side] = np.log(weight.sum() + 1)
            for labeler in ballots.T:
                seen = np.bincount(labeler, weight, minlength=3) + 0.5
                chance[:, side] += np.log(seen / seen.sum())[labeler]
        real = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -500, 500)))
    return real


def train_classifier(counts: dict[str, int], steps: int = 400) -> set[str]:
    """The cells that the final classifier takes for personal data.

    A logistic regression on kind, votes and features, weighted by how often
    a cell occurs, learns the estimated probabilities.
    """
    if not counts:
        return set()
    cells = sorted(counts)
    weight = np.array([counts[c] for c in cells], float)
    target = reliabilities(cells, weight)
    marks = sorted({(i, v) for cell in cells for i, v in enumerate(cell)})
    x = np.array([[cell[i] == v for i, v in marks] + [True] for cell in cells], float)
    w, share = np.zeros(x.shape[1]), weight / weight.sum()
    for _ in range(steps):
        w -= x.T @ (share * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w
    return {cell for cell, score in zip(cells, x @ w, strict=True) if score > 0}


def fit(found: DataFrame) -> set[str]:
    """Train on the candidates of all rows of ``found`` (see ``find_spans``)."""
    cells = found.select(F.explode("found.likely.cell").alias("cell")).groupBy("cell").count()
    return train_classifier({row["cell"]: row["count"] for row in cells.collect()})


def all_spans(accepted: set[str]) -> Column:
    """Base spans and accepted candidates of ``found``, by kind, then start."""
    cells = F.array(*[F.lit(c) for c in sorted(accepted)]).cast("array<string>")
    added = F.filter("found.likely", lambda s: F.array_contains(cells, s["cell"]))
    plain = F.transform(added, lambda s: F.struct(s["kind"], s["start"], s["end"]).cast(SPAN))
    return F.array_sort(F.concat("found.base", plain))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every document.

    Returns one row per input row: ``doc_id``, the number of base spans of
    each kind, ``base_sha256`` (of the base spans as text) and ``spans`` (all
    spans as text).  Null texts are empty ones.
    """
    found = stored(in_small_batches(docs).select("doc_id", find_spans(F.col("text")).alias("found")), "spans")
    base = F.array_sort("found.base")

    def number(kind: int) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{KINDS[kind]}") for kind in (EMAIL, IP, CARD, PHONE)],
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(all_spans(fit(found))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data replaced by its kind, as in ``<EMAIL>``.

    Where spans overlap, the first one's kind stands for all.  Null texts
    stay null.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        masked = []
        for text, found in zip(texts, spans, strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            masked.append(text if text is None else "".join(parts) + text[at:])
        return pd.Series(masked, dtype=object)

    # The row is one column here, so its columns can have any names.  It is stored,
    # so texts are searched once and no task has to hold both Python functions.
    found = in_small_batches(docs).select(F.struct("*").alias("row"), find_spans(F.col("text")).alias("found"))
    found = stored(found, "found")
    masked = F.col("row").withField("text", mask("row.text", all_spans(fit(found))))
    return found.select(masked.alias("row")).select("row.*")
