"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Fixed patterns find what is written in the usual ways. A character-level LSTM with
a CRF, trained on the spans that the patterns find and on rewritten ones, adds
what is written differently, such as a phone number without its plus sign. Each
text is covered by overlapping windows; a span is taken from the window that has it
nearest to its middle. The pieces of one that is too long for a window are joined, and
overlapping finds are settled over the whole text.

Whatever the network finds must still hold an at sign or enough digits, so windows
without either are passed over: they can't add anything.

* Null and empty texts hold no spans; other columns are kept, those named like the
  result's own are replaced.
* Spans are ordered by kind, as in ``KINDS``, and start; offsets count code points.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.char_tagger import CharTagger, char_codes
from tallystar.llm.common import per_text, read, share

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
#: A window starts every so many characters; the middle of a span is nearest to the
#: middle of exactly one window.
STEP = 48
#: Windows that are tagged at once.
BATCH = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match of these can begin inside a run of digits, which saves trying each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLTALE = re.compile("[0-9@]")
_DIGITS = re.compile("[0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the checksum of payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in _DIGITS.findall(text)]
    return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


CHECKS = (lambda text: "@" in text, is_ip, is_card, is_phone)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the local part, an at sign and a domain, in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of what the fixed patterns find, each kind by itself."""
    if not _TELLTALE.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if CHECKS[kind](m[0])]
    return found


def rewritten(kind: int, text: str, draw: random.Random) -> str:
    """The same data written in a less usual way."""
    if kind == 0:
        return text.replace("@", draw.choice([" @ ", "@ ", " @"]))
    if kind == 2:
        return re.sub(r"(?<=\d{4})[ -]?(?=\d)", draw.choice([".", "/", " - "]), digits_of(text)[:4]) \
            + draw.choice([".", "/", "  "]).join(["", *re.findall("..?.?.?", digits_of(text)[4:])])
    if kind == 3:
        return draw.choice([text[1:], text.partition(" ")[2] or text[1:], "00" + text[1:]])
    return text.replace(".", draw.choice([" . ", ". "]))


def training_windows(texts: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the texts' spans and other numbers, and the tags of their characters.

    Tag 0 is for other text; a kind's first character and its others have tags of their own.
    """
    draw, windows, tags = random.Random(seed), [], []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        places = [(s[1], s) for s in spans]
        places += [(m.start(), None) for m in list(_TELLTALE.finditer(text))[:200:20]
                   if not any(a <= m.start() < b for _, a, b in spans)]
        for at, span in places:
            for changed in (False, True) if span else (False,):
                first = max(0, at - draw.randrange(WINDOW - 40))
                piece, marks = text[first:first + WINDOW], np.zeros(WINDOW, np.int64)
                inside = [(k, a - first, b - first) for k, a, b in spans
                          if a >= first and b <= first + WINDOW]
                if changed:
                    kind, a, b = span[0], at - first, span[2] - first
                    other = rewritten(kind, text[at:span[2]], draw)
                    piece = (piece[:a] + other + text[span[2]:])[:WINDOW]
                    inside = [s for s in inside if s[2] <= a] + [(kind, a, a + len(other))]
                for kind, a, b in inside:
                    if b <= WINDOW:
                        marks[a:b] = 2 + 2 * kind
                        marks[a] = 1 + 2 * kind
                codes = char_codes(piece)
                windows.append(np.pad(codes, (0, WINDOW - len(codes))))
                tags.append(marks)
    return np.array(windows).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame, texts: int = 1500, chars: int = 4000, steps: int = 250) -> CharTagger:
    """Learn from about ``texts`` texts that hold a digit or at sign, cut to ``chars`` characters."""
    telling = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    rate = texts / max(1, telling.count())
    start = F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - 200, F.lit(1))
    rows = (telling.where(share("doc_id", F.lit("tagger")) < rate).limit(2 * texts)
            .select(F.substring("text", start, F.lit(chars))).collect())
    windows, tags = training_windows(sorted(r[0] for r in rows))
    tagger = CharTagger.create(1 + 2 * len(KINDS))
    return tagger.fit(windows, tags, steps) if len(windows) else tagger


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """What the network finds in each text, by itself."""
    places, windows = [], []
    for i, text in enumerate(texts):
        if not _TELLTALE.search(text):
            continue
        # Windows begin half a step before the text, so that its first characters have a middle too.
        wanted = sorted({w for m in _TELLTALE.finditer(text)
                         for w in range((m.start() + STEP // 2 - WINDOW) // STEP + 1,
                                        (m.start() + STEP // 2) // STEP + 1)})
        for w in wanted:
            first = w * STEP - STEP // 2
            codes = char_codes(text[max(0, first):first + WINDOW])
            before = max(0, -first)
            places.append((i, first))
            windows.append(np.pad(codes, (before, WINDOW - len(codes) - before)))
    found: list[list[Span]] = [[] for _ in texts]
    for at in range(0, len(windows), BATCH):
        tags = tagger.tag(np.array(windows[at:at + BATCH]))
        for row in np.flatnonzero(tags.any(axis=1)):
            i, first = places[at + row]
            for kind, a, b in _runs(tags[row]):
                # Of the windows that see a span, the one with it in its middle half counts.
                if WINDOW // 4 <= (a + b) // 2 < WINDOW // 4 + STEP:
                    found[i].append((kind, first + a, first + b))
    return [[*spans, *_joined(spans)] for spans in found]


def _joined(spans: list[Span]) -> list[Span]:
    """What overlapping spans of one kind cover together."""
    joined: list[Span] = []
    for kind, a, b in sorted(spans):
        if joined and joined[-1][0] == kind and a < joined[-1][2]:
            joined[-1] = (kind, joined[-1][1], max(b, joined[-1][2]))
        else:
            joined.append((kind, a, b))
    return [s for s in joined if s not in spans]


def _runs(tags: np.ndarray) -> Iterator[Span]:
    """Maximal runs of one kind, cut where a character is tagged as a first one."""
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(tags)], strict=True):
        if kinds[a]:
            yield int(kinds[a]) - 1, a, b


def settled(text: str, known: list[Span], found: list[Span]) -> list[Span]:
    """The pattern spans and those found spans that are sound and overlap no other.

    Of found spans that overlap each other, the longest stays.
    """
    taken, added = bytearray(len(text) if found else 0), []
    for _, a, b in known if found else ():
        taken[a:b] = b"\1" * (b - a)
    for kind, a, b in sorted(found, key=lambda s: (s[1] - s[2], s[1])):
        a, b = a + len(text[a:b]) - len(text[a:b].lstrip()), a + len(text[a:b].rstrip())
        if a < b and CHECKS[kind](text[a:b]) and taken.find(1, a, b) < 0:
            taken[a:b] = b"\1" * (b - a)
            added.append((kind, a, b))
    return sorted(known + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """``docs`` with ``spans`` (all) and ``pattern_spans``, each ``kind:start:end``, comma-joined."""

    def find(texts: list[str]) -> pa.Array:
        known = [pattern_spans(t) for t in texts]
        every = [settled(*x) for x in zip(texts, known, tagged_spans(texts, tagger), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(map(_written, x), pa.string()) for x in (every, known)], ["every", "known"])

    return (docs.withColumn("_found", per_text("every string, known string", find)("text"))
            .withColumns({"spans": F.col("_found.every"), "pattern_spans": F.col("_found.known")})
            .drop("_found"))


def redacted(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets.

    Texts without personal data and null texts stay as they are.
    """

    def redact(texts: list[str]) -> pa.Array:
        out = []
        for text, found in zip(texts, tagged_spans(texts, tagger), strict=True):
            end, parts = 0, []
            for kind, a, b in sorted(settled(text, pattern_spans(text), found), key=lambda s: s[1:]):
                if a >= end:
                    parts += [text[end:a], f"<{KINDS[kind].upper()}>"]
                end = max(end, b)
            out.append("".join([*parts, text[end:]]))
        return pa.array(out, pa.string())

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), per_text("string", redact)("text")))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the patterns' finds, and all spans."""
    docs = read(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    counts = [F.regexp_count("pattern_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
