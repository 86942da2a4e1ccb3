"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized, each ends with a separator id, and documents longer
than a sequence are cut into full sequences and a rest.  Only the pieces'
lengths are shuffled: random groups of pieces are packed independently with
first-fit decreasing, so groups stay the same size however much data there
is.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import in_small_batches, stored

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"

#: Bytes that a worker's remembered words may take before it starts afresh, and
#: about what a word takes, by itself and for each character.  Texts without
#: spaces are words as well, so their number alone would bound nothing.
MEMORY, WORD_BYTES, CHARACTER_BYTES = 1 << 28, 250, 16

#: Signs that never join the letters before them.
SIGNS = string.punctuation


class WordEncoder:
    """Ids of texts as little-endian 32-bit bytes, by a ``tokenizers`` file.

    For vocabularies that ignore case and white space and never join letters
    with punctuation: every distinct word is encoded once and its ids are
    reused, also by later tasks of the same Python worker.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for piece, number in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.used = 0

    def encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.asarray(e.ids, "<u4").tobytes() for e in found]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only: as one text, cut where words end."""
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.asarray(found.ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a letter that the vocabulary takes for a sign
            return self.encode(words)
        data, cuts = ids.tobytes(), (4 * ends).tolist()
        return [data[start:end] for start, end in zip([0, *cuts], cuts, strict=False)]

    def learn(self, words: set[str]) -> None:
        """Remember ``words``; case and closing signs don't need a new encoding."""
        known, plain = self.known, {}
        for word in words:
            # Special tokens like <|endoftext|> are the only words whose case counts.
            lower = word.lower() if word.isascii() and "<|" not in word else word
            stem = lower.rstrip(SIGNS)
            # Some letters become a letter and a sign in lower case.
            plain[word] = (stem, lower[len(stem) :]) if stem.lower().isalpha() else (lower, "")
        new = {part for parts in plain.values() for part in parts}.difference(known)
        letters = [part for part in new if part.isalpha()]
        others = list(new.difference(letters))
        known.update(zip(letters, self.encode_letters(letters), strict=True))
        known.update(zip(others, self.encode(others), strict=True))
        for word, (stem, signs) in plain.items():
            known[word] = known[stem] + known[signs]
        self.used += sum(WORD_BYTES + CHARACTER_BYTES * len(word) for word in new.union(words))

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.known):
            if self.used > MEMORY:
                self.forget()
                new = set(words) - {""}
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest items first.

    A tournament tree holds the bins' free space; every inner node knows the
    larger value below it, so the first bin that fits is found in
    logarithmic time.  Equal sizes go in input order.
    """
    n = len(sizes)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document.

    ``docs`` has ``doc_id`` and ``text``; a null text is an empty one, which
    still has its end id.  ``ids_crc32`` is the checksum of the piece's ids
    as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})
    end = np.asarray([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = definition.value  # one object for all tasks of a worker
        encode = shared.setdefault("encoder", None) or WordEncoder(shared["definition"])
        shared["encoder"] = encode
        for batch in batches:
            doc, start, length, crc, total = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    doc.append(doc_id)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(doc, "Int64"),
                    "start": start,
                    "length": length,
                    "ids_crc32": crc,
                    "doc_tokens": total,
                }
            )

    texts = in_small_batches(docs).select(
        F.col("doc_id").cast("long").cast("string").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInPandas(cut, PIECES)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    group_tokens: int = 1 << 19,
    seed: int = 17,
) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``capacity``.

    Returns one row per piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.  Pieces of a sequence follow each
    other without gaps from offset 0.  Groups hold about ``group_tokens``
    tokens each; a piece's group depends on a hash of its document and start,
    so one long document spreads over groups as well.

    Rows that repeat a document are packed once each.  A null ``doc_id``
    stays null.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // group_tokens) or 1

    def place(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["length", "ids_crc32", "doc_id", "start"], ascending=False)
        bins, offsets = first_fit_decreasing(piece["length"].to_numpy(), capacity)
        return piece.assign(
            sequence_id=(piece["pack_group"].to_numpy() << 32) + bins, offset=offsets
        ).drop(columns="pack_group")

    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(place, PACKED)
