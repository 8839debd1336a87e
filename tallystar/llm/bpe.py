"""Byte-pair encoding by proposing tokens and verifying them, and its inverse.

A word's tokens are first proposed by taking the longest token that fits, again and
again from left to right. That is usually what merging pairs in rank order gives, and
it can be proved: a row of tokens is the merge result exactly if each pair of neighbours
is *compatible*, that is, if no merge would ever have crossed the border between them.
All distinct pairs of a batch are tested at once; only words with an incompatible pair
are merged step by step.

Compatibility follows from the merge ranks alone. Just before the end, the border lies
between the two tokens; undoing merges from the latest to the earliest shows which
symbols met at it before. A pair that met could have merged if its rank comes before
the merges that used either symbol up; of equal merges, the left one is made first.

* Texts that hold an added token (such as an end mark) are encoded by the tokenizer
  library, which gives it its own id.
* A null text is an empty one and has no ids; null ids decode to the empty text.
* Ids that the vocabulary lacks decode to nothing; bytes that aren't UTF-8 to U+FFFD.
* Other columns are kept, except those that the result's columns replace. Repeated rows
  and empty tables need no care.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystar.llm.common import per_text, read
from tallystar.llm.tokens import BYTE_CHARS, WordEncoder, default_tokenizer, spelled

#: Later than every merge.
NEVER = np.iinfo(np.int64).max
#: Stands between words; byte-level vocabularies write it as another character.
BREAK = "\n"


class Merges:
    """The merges of a byte-level vocabulary: each token's two parts and its rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        size = max(self.ids.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank, self.length = np.full(size, -1), np.zeros(size, np.int64)
        for token, i in self.ids.items():
            self.length[i] = len(token)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        parts = np.array([[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in pairs],
                         np.int64).reshape(-1, 3)
        self.left[parts[:, 2]], self.right[parts[:, 2]] = parts[:, 0], parts[:, 1]
        self.rank[parts[:, 2]] = np.arange(len(parts))
        self.base = size
        keys = parts[:, 0] * size + parts[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def rank_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """When two neighbouring symbols merge, if ever."""
        if not len(self.keys):
            return np.full(len(first), NEVER)
        key = first * self.base + second
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether the border between each two tokens is still there at merge ``until``."""
        good = np.ones(len(first), bool)
        todo = np.arange(len(first))
        x, y = first.copy(), second.copy()
        # The merges that use up the symbols left and right of the border.
        x_used, y_used = (np.array(np.broadcast_to(until, len(first))) for _ in range(2))
        while len(todo):
            met = self.rank_of(x, y)
            crossed = (met < x_used) & (met <= y_used) & (met < NEVER)
            good[todo[crossed]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            go = ~crossed & ((x_rank >= 0) | (y_rank >= 0))
            undo_x = x_rank > y_rank
            x_used, y_used = np.where(undo_x, x_rank, x_used)[go], np.where(undo_x, y_used, y_rank)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            todo = todo[go]
        return good

    def reachable(self) -> np.ndarray:
        """Whether merging a token's own letters gives that token."""
        made = np.flatnonzero(self.rank >= 0)
        good = np.ones(self.base, bool)
        # The last merge is the token's own, so its border must last until then.
        good[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        while True:
            better = good.copy()
            better[made] &= good[self.left[made]] & good[self.right[made]]
            if (better == good).all():
                return good
            good = better


class Speculation:
    """Encodes words, written in the vocabulary's own letters, many at a time."""

    def __init__(self, path: str, merge: Callable[[str], list[int]]):
        self.merges, self.merge = Merges(path), merge
        self.longest = ahocorasick.Automaton()
        good = self.merges.reachable()
        for token, i in self.merges.ids.items():
            if good[i]:
                self.longest.add_word(token, i)
        self.longest.make_automaton()

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens from left to right, and where each word's tokens begin."""
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(BREAK.join(words))), np.int64)
        last, ids = found[::2], found[1::2]
        begins = np.cumsum([0, *[len(w) + 1 for w in words]])
        return ids, np.searchsorted(last, begins)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids begin; the last entry is the end."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ids, begins = self.propose(words)
        sizes = np.array([len(w) for w in words])
        covered = np.concatenate([[0], np.cumsum(self.merges.length[ids])])
        wrong = covered[begins[1:]] - covered[begins[:-1]] != sizes
        if len(ids) > 1:
            pairs, which = np.unique(ids[:-1] * self.merges.base + ids[1:], return_inverse=True)
            bad = ~self.merges.compatible(*np.divmod(pairs, self.merges.base))[which]
            bad[begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(ids))] - 1] = False  # between words
            at = np.flatnonzero(bad)
            wrong[np.searchsorted(begins, at, "right") - 1] = True
        failed = np.flatnonzero(wrong)
        if not len(failed):
            return ids.astype(np.uint32), begins
        exact = [self.merge(words[i]) for i in failed.tolist()]
        counts = np.diff(begins)
        kept = ids[~np.repeat(wrong, counts)]
        counts[failed] = [len(x) for x in exact]
        out = np.empty(counts.sum(), np.uint32)
        from_exact = np.repeat(wrong, counts)
        out[from_exact] = np.fromiter(chain.from_iterable(exact), np.uint32)
        out[~from_exact] = kept
        return out, np.concatenate([[0], np.cumsum(counts)])


class SpeculativeEncoder(WordEncoder):
    """Encodes texts like :class:`WordEncoder`, new words by speculation."""

    def __init__(self, path: str):
        self.speculation = Speculation(path, lambda w: [t.id for t in self.tokenizer.model.tokenize(w)])
        super().__init__(path)
        self.marks = dict(zip(",.", self._ids([",", "."]), strict=True))

    def _prepare(self, parts: list[list[str]]) -> None:
        """Encode all new words at once."""
        new = list({w for p in parts for w in p[1:] if w not in self.known})
        plain, letters, marks, others = [], [], [], []
        for word in new:
            # Letters, with or without a comma or full stop, need no splitting.
            stem, mark = (word, b"") if word.isalpha() else (word[:-1], self.marks.get(word[-1:]))
            if mark is not None and stem.isalpha():
                plain.append(word)
                letters.append(spelled(stem))
                marks.append(mark)
            else:
                others.append(word)
        merged = self._joined(letters, np.arange(len(letters) + 1))
        self.new = {w: ids + m for w, ids, m in zip(plain, merged, marks, strict=True)}
        self.new.update(zip(others, self._ids([f" {w}" for w in others]), strict=True))

    def _new_word(self, word: str) -> bytes:
        return self.new[word]

    def _ids(self, texts: list[str]) -> list[bytes]:
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        pieces = [[piece for piece, _ in split(t)] for t in texts]
        return self._joined(list(chain.from_iterable(pieces)), np.cumsum([0, *map(len, pieces)]))

    def _joined(self, pieces: list[str], ends: np.ndarray) -> list[bytes]:
        """The ids of consecutive pieces, cut at the given ones."""
        ids, begins = self.speculation.encode(pieces)
        data, cuts = ids.astype("<u4").tobytes(), (4 * begins[ends]).tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@cache
def _encoder(path: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(path)


@cache
def _token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for; the last entry is for unknown ids."""
    tokenizer = Tokenizer.from_file(path)
    letters = {c if isinstance(c, str) else chr(c): b for b, c in BYTE_CHARS.items()}
    table = [b""] * (max(tokenizer.get_vocab().values()) + 2)
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(map(letters.get, token)) if all(c in letters for c in token) else token.encode()
    return table


def _decoded(rows: list[bytes | None], tokenizer: str) -> list[str]:
    table = _token_bytes(tokenizer)
    numbers = (np.minimum(np.frombuffer(r or b"", "<u4"), len(table) - 1).tolist() for r in rows)
    return [b"".join(map(table.__getitem__, n)).decode("utf-8", "replace") for n in numbers]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the column ``ids``: each text's ids as little-endian unsigned 32-bit integers."""

    def ids(texts: list[str]) -> pa.Array:
        return pa.array(_encoder(tokenizer).encode(texts), pa.binary())

    return docs.withColumn("ids", per_text("binary", ids)("text"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the texts that its ``ids`` stand for."""
    return encoded.withColumn("decoded", per_text(
        "string", lambda rows: pa.array(_decoded(rows, tokenizer), pa.string()))("ids"))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of each text's ids and of what they decode to.

    Both steps are made in one pass over small slices, so neither result is held for many texts.
    """

    def digests(texts: list[str]) -> pa.Array:
        ids = _encoder(tokenizer).encode(texts)
        return pa.StructArray.from_arrays(
            [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([sha256(x).hexdigest() for x in ids], pa.string()),
             pa.array([sha256(t.encode()).hexdigest() for t in _decoded(ids, tokenizer)], pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    found = per_text("n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return (docs.withColumn("_found", found("text"))
            .withColumns({c: F.col(f"_found.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("_found"))


def document_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; report the number of ids and what both steps gave."""
    docs = read(spark, root).select("doc_id", "text")
    return round_trip_digests(docs, tokenizer or default_tokenizer()).drop("text")
