"""SentencePiece encoding and decoding with a batched Viterbi search.

The best segmentation of a word into vocabulary pieces is found for all words
of one length at a time: substring hashes are looked up among the sorted
hashes of the pieces, and each step extends the best segmentation of all
words by one character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import in_small_batches

#: Odd multiplier of the rolling hash over code points, modulo 2**64.
BASE = 0x9E3779B97F4A7C15

#: A word with the spaces before it; no piece reaches into the next one.
WORDS = re.compile(r" *[^ ]+| +")

#: Longer words are cut before the search.  Shorter ones take less time whole.
LONG_WORD = 64

#: Matrix cells that a search holds at once; few enough for a processor's cache.
CELLS = 1 << 19

#: Bytes that a worker's remembered words may take before it starts afresh, and
#: about what a word takes, by itself and for each character.
MEMORY, WORD_BYTES, CHARACTER_BYTES = 1 << 28, 250, 8


def read_pieces(path: str) -> dict:
    """Pieces, their log probabilities and the ids of single bytes.

    Files of merge ranks have no probabilities; there a piece of rank r gets
    those of Zipf's law, 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if np.all(scores == np.round(scores)):
        rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 1
        scores = -np.log(rank) - np.log(np.sum(1 / rank))
    return {
        "pieces": {model.id_to_piece(i).replace("▁", " "): i for i in plain},
        "scores": scores,
        "bytes": {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)},
    }


class PieceCoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, model: dict):
        self.bytes = model["bytes"]
        pieces, scores = dict(model["pieces"]), list(model["scores"])
        self.unknown = min(scores) - 10
        for byte, i in self.bytes.items():  # such as the line break
            if byte < 128 and chr(byte) not in pieces:
                pieces[chr(byte)] = i
                scores.append(self.unknown)
        self.text = {i: p.encode() for p, i in pieces.items()}
        self.text |= {i: bytes([byte]) for byte, i in self.bytes.items()}
        self.longest = max(map(len, pieces))
        powers = [1]
        for _ in range(self.longest):
            powers.append(powers[-1] * BASE % 2**64)
        self.powers = np.array(powers, np.uint64)
        keys = np.array([self.hash_word(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array(list(pieces.values()), np.int64)[order]
        self.scores = np.array(scores)[order]
        self.known: dict[str, bytes] = {}
        self.used = 0

    @staticmethod
    def hash_word(word: str) -> int:
        value = 0
        for c in word:
            value = (value * BASE + ord(c) + 1) % 2**64
        return value

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """What the hash takes for each character of words of one length."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        return codes.reshape(len(words), -1).astype(np.uint64) + np.uint64(1)

    def matches(self, codes: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For pieces of 1 to ``depth`` characters: where they begin, and which they are."""
        rolling = np.zeros(codes.shape, np.uint64)
        for k in range(depth):
            rolling = rolling[:, : codes.shape[1] - k] * np.uint64(BASE) + codes[:, k:]
            at = np.minimum(np.searchsorted(self.keys, rolling), len(self.keys) - 1)
            yield self.keys[at] == rolling, at

    def parts(self, word: str) -> list[str]:
        """``word``, cut wherever no piece reaches across.

        The parts' best pieces are the word's, and parts recur where long runs
        without a space don't.
        """
        across = np.zeros(len(word) + 1, np.int64)
        for k, (hit, _) in enumerate(self.matches(self.codes([word]), self.longest)):
            begins = np.flatnonzero(hit[0])
            across[begins + 1] += 1
            across[begins + k + 1] -= 1
        cuts = [*np.flatnonzero(np.cumsum(across)[:-1] == 0).tolist(), len(word)]
        return [word[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]

    def split(self, text: str) -> list[str]:
        """The words of a text, long ones in parts."""
        words = WORDS.findall(f" {text}")
        if max(map(len, words)) > LONG_WORD:
            return [part for word in words for part in (self.parts(word) if len(word) > LONG_WORD else [word])]
        return words

    def search(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length as little-endian 32-bit bytes."""
        m, n = len(words), len(words[0])
        codes, rows, depth = self.codes(words), np.arange(m), min(self.longest, n)
        best = np.full((m, n + 1), -np.inf)
        best[:, 0] = 0
        # The last piece, and its length less one, of the best way to each position.
        last, back = np.full((m, n + 1), -1, np.int32), np.zeros((m, n + 1), np.int32)
        width = max(depth, CELLS // (m * depth))
        for start in range(0, n, width):
            # Long words advance in blocks, which begin with the pieces that reach into them.
            first, stop = max(0, start + 1 - depth), min(start + width, n)
            found = np.full((m, stop - first, depth), -1, np.int32)
            value = np.full((m, stop - first, depth), -np.inf, np.float32)
            value[:, :, 0] = self.unknown
            for k, (hit, at) in enumerate(self.matches(codes[:, first:stop], min(depth, stop - first))):
                found[:, : hit.shape[1], k][hit] = at[hit]
                value[:, : hit.shape[1], k][hit] = self.scores[at[hit]]
            for end in range(start + 1, stop + 1):
                ks = np.arange(min(depth, end))
                total = best[:, end - 1 - ks] + value[:, end - 1 - ks - first, ks]
                back[:, end] = choice = total.argmax(1)
                best[:, end] = total[rows, choice]
                last[:, end] = found[rows, end - 1 - choice - first, choice]
        # Follow the backpointers of all words at once, filling ids from the right.
        out, first = np.zeros((m, n), "<u4"), np.full(m, n)
        end, odd = np.full(m, n), np.zeros(m, bool)
        while len(live := np.flatnonzero(end)):
            piece = last[live, end[live]]
            end[live] -= back[live, end[live]] + 1
            odd[live] |= piece < 0
            first[live] -= 1
            out[live, first[live]] = np.where(piece < 0, 2**31 + codes[live, end[live]] - 1, self.ids[piece])
        ids = [row[at:].tobytes() for row, at in zip(out, first.tolist(), strict=True)]
        for i in np.flatnonzero(odd):
            ids[i] = self.spell(out[i, first[i] :])
        return ids

    def spell(self, ids: np.ndarray) -> bytes:
        """Replace characters without a piece by the pieces of their bytes."""
        spelled = []
        for i in ids.tolist():
            if i < 2**31:
                spelled.append(i)
            else:
                spelled += [self.bytes[b] for b in chr(i - 2**31).encode("utf-8", "replace")]
        return np.array(spelled, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, after the space that every text begins with."""
        split = [self.split(t) if t else [] for t in texts]
        if self.used > MEMORY:
            self.known, self.used = {}, 0
        by_length: dict[int, list[str]] = {}
        for word in set().union(*split).difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            self.used += len(words) * (WORD_BYTES + CHARACTER_BYTES * length)
            step = max(1, CELLS // (length * min(length, self.longest)))
            for at in range(0, len(words), step):
                some = words[at : at + step]
                self.known.update(zip(some, self.search(some), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<u4") for w in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _coder(shared: dict) -> PieceCoder:
    """The coder of this Python worker, made on first use."""
    if "coder" not in shared:
        shared["coder"] = PieceCoder(shared["model"])
    return shared["coder"]


def encode(docs: DataFrame, model_path: str, rows: int = 256) -> DataFrame:
    """``docs`` with ``ids`` of ``text`` and ``intact``.

    ``intact`` tells whether decoding the ids gives the text again.  Null
    and empty texts have no ids.  Texts are encoded ``rows`` at a time, very long
    ones whole.  Repeated rows get the same ids, and an empty table stays empty.
    Columns named ``ids`` and ``intact`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": read_pieces(model_path)})

    @F.pandas_udf("ids array<int>, intact boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        coder, texts, ids, intact = _coder(shared.value), [t or "" for t in texts], [], []
        for at in range(0, len(texts), rows):
            some = texts[at : at + rows]
            found = coder.encode(some)
            intact += [coder.decode(i) == t for i, t in zip(found, some, strict=True)]
            ids += [i.astype(np.int32) for i in found]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "intact": intact})

    docs = in_small_batches(docs)
    others = docs.drop("ids", "intact").columns
    return docs.select(F.struct(*others).alias("row"), of("text").alias("encoded")).select("row.*", "encoded.*")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids``; null ids give an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast({"model": read_pieces(model_path)})

    @F.pandas_udf("string")
    def of(ids: pd.Series) -> pd.Series:
        coder = _coder(shared.value)
        return pd.Series([coder.decode(np.asarray([] if i is None else i, np.int64)) for i in ids], dtype=object)

    return encoded.withColumn("decoded", of("ids"))
