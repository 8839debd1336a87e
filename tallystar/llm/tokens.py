"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

Byte-level vocabularies of this kind never join text across a single space
between two words, so a text's ids are those of its words in a row. Words
repeat a lot, so each worker keeps the ids of words it has met twice and only
hands others to the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import count

import numpy as np
from tokenizers import Tokenizer

#: The vocabulary used unless a path is given.
FILE_NAME = "byte_bpe_50k.json"
#: Words whose ids a worker keeps; above it, it starts afresh.
KEPT_WORDS = 600_000
#: Places in the table that remembers, by hash, which words were met once.
MET_PLACES = 1 << 24

#: Signs that a space has other white space beside it, where a cut could change the ids.
_UNSAFE = ("  ", " \n", "\n ", " \t", "\t ", " \r", "\r ", "\x0b", "\x0c")
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Letters, or anything else, in a row.
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: Signs that ids may depend on more than one run: short forms such as 's, and most white space.
_JOINED = re.compile(r"'|\s\s|[^\S\n]")

#: How byte-level vocabularies write bytes: printable Latin-1 characters stand for
#: themselves, the other bytes take the characters from 256 on in turn.
_next = count(256)
BYTE_CHARS = {b: b if chr(b).isprintable() and b != 32 else next(_next) for b in range(256)}
SPACE = chr(BYTE_CHARS[32])

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, made on first use."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def words(text: str) -> list[str]:
    """The text cut where cutting leaves its ids as they are; later words begin with a space."""
    safe = not any(x in text for x in _UNSAFE) and not text.startswith(" ") \
        and not text.endswith(" ") and (text.isascii() or not _OTHER_SPACE.search(text))
    return text.split(" ") if safe else _BETWEEN_WORDS.split(text)


def _is_plain(run: str) -> bool:
    """Whether a run holds only letters or none. Patterns take some numbers, such as a half, for letters."""
    return run.isalpha() or not run[0].isalnum() or run[0].isdecimal()


def spelled(letters: str, before: str = SPACE) -> str:
    """``letters`` as byte-level vocabularies write them."""
    return before + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_CHARS))


class KnownWords(dict):
    """The ids of words. Those of any other word are found when asked for, and kept from the second time on."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find, self.met = find, bytearray(MET_PLACES)

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        place = hash(word) % MET_PLACES
        if self.met[place]:
            self[word] = ids
        self.met[place] = 1
        return ids


class WordEncoder:
    """Encodes texts word by word; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = KnownWords(self._new_word)
        self.runs: dict[str, bytes] = {}

    def encode(self, texts: list[str], end_id: int | None = None) -> list[bytes]:
        """The ids of each text, followed by ``end_id`` if there is one."""
        if len(self.known) + len(self.runs) > KEPT_WORDS:
            self._forget()
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        # The tokenizer looks for added tokens anywhere in a text, so it gets such texts whole.
        whole = [i for i, t in enumerate(texts) if any(a in t for a in self.added)]
        if whole:
            texts = list(texts)
            encoded_whole = self._library_ids([texts[i] for i in whole])
            for i in whole:
                texts[i] = ""
        parts = [words(t) for t in texts]
        self._prepare(parts)
        # A text's first word has no space before it.
        firsts = self._ids([p[0] for p in parts])
        ids_of = self.known.__getitem__
        encoded = [b"".join([f, *map(ids_of, p[1:]), end]) for f, p in zip(firsts, parts, strict=True)]
        for i in whole:
            encoded[i] = encoded_whole.pop(0) + end
        return encoded

    def _prepare(self, parts: list[list[str]]) -> None:
        """Called with the words of some texts before they are looked up."""

    def _new_word(self, word: str) -> bytes:
        """The ids of a word that follows a space.

        The tokenizer never joins letters with what is beside them, so these are the ids of the
        word's runs of letters and of other characters. Letters need no splitting and go straight to
        the vocabulary's model; few of the other runs are new.
        """
        if word.isalpha():
            return self._merge(spelled(word))
        first, *others = runs = _RUNS.findall(word)
        if _JOINED.search(word) or not (word.isascii() or all(map(_is_plain, runs))):
            return self._ids([f" {word}"])[0]
        head = self.known.get(first) or (self._merge(spelled(first)) if first.isalpha() else self._ids([f" {first}"])[0])
        for run in others:
            if run not in self.runs:
                self.runs[run] = self._merge(spelled(run, "")) if run.isalpha() else self._ids([run])[0]
        return b"".join([head, *map(self.runs.__getitem__, others)])

    def _merge(self, letters: str) -> bytes:
        """The ids of letters that are written as in the vocabulary."""
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that hold no added token."""
        return self._library_ids(texts)

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
