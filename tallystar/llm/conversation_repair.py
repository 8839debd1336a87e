"""Repairing the turns of damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with an assistant's; or it has no turns. Every turn is kept, given the
role user or assistant (3), or deleted (4); empty user or assistant turns can be inserted
anywhere (3 each). Blank and repeated turns must go. A truncated turn that stays costs 3.

Roles and faults make each turn one of a dozen signs, so conversations are short words over a
tiny alphabet that repeat the same passages. Each batch of them is compressed with Re-Pair: the most frequent
pair of neighbours becomes a new sign, again and again. A sign has one *transfer*: for every
state before and after it (nothing yet, after a system, user or assistant turn), the least cost
and the edits that reach it, as a rope. A new sign's transfer is the min-plus product of its two
parts', worked out once for all conversations that hold it. Long conversations are cut
into segments of bounded size, compressed anywhere, and joined by the same product.

* Turns are in order of ``turn`` (nulls first), then role and text.
* A null role or text is one space, which is blank as a text. Roles are told by their first letter; any
  but s, u and a, or none, is another role.
* A turn's first fault counts: *blank* (white space only), *duplicate* (its role and text came
  before in the conversation), *truncated* (its last character but white space is not ``.!?``).
* Of the cheapest repairs, the one whose edit initials come first in ASCII order is made.
* Rows without a ``conv_id`` form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.common import written

WHITE = " \t\n\x0b\x0c\r"
#: A turn's sign tells its role (system, user, assistant, another) and fault: none, truncated
#: (upper case), or one for which it must go (digit).
ROLES, SIGNS = "suao", "suaoSUAO1234"
LEGAL = ("su", "ua", "au")
#: Turns in a segment, at most.
SEGMENT = 1 << 14
#: A new sign must shorten the text by one part in so many; else finding it costs more than it saves.
WORTHWHILE = 256
FIRST_TURN = -(1 << 63)

REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

#: States: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

Rope = str | tuple["Rope", "Rope"]
Transfer = dict[tuple[int, int], tuple[int, Rope]]


# -- least repairs ------------------------------------------------------------------------

def leaves(rope: Rope) -> list[str]:
    found, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            todo += (part[1], part[0])
    return found


def offer(best: Transfer, states: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper edits, of equally cheap ones those that come first in ASCII order."""
    if states in best:
        least, other = best[states]
        if cost > least or cost == least and "".join(leaves(edits)) >= "".join(leaves(other)):
            return
    best[states] = (cost, edits)


def transfer_of(sign: str) -> Transfer:
    """What one turn can become, with the turns inserted before it."""
    role, out = SIGNS.index(sign) % 4, {}
    for start in range(4):
        state, inserted = start, ""
        for _ in range(3):
            offer(out, (start, state), 3 * len(inserted) + 4, inserted + "D")
            if not sign.isdigit():
                extra = 3 * len(inserted) + 3 * sign.isupper()
                offer(out, (start, AFTER[state]), extra + 3, inserted + "R")
                if role == 0 and state == START:
                    offer(out, (start, SYSTEM), extra, inserted + "K")
                elif role == AFTER[state] - 1:
                    offer(out, (start, AFTER[state]), extra, inserted + "K")
            state, inserted = AFTER[state], inserted + "I"
    return out


def joined(first: Transfer, second: Transfer) -> Transfer:
    out: Transfer = {}
    for (start, state), (cost, edits) in first.items():
        for end in range(4):
            if (state, end) in second:
                more, later = second[state, end]
                offer(out, (start, end), cost + more, (edits, later))
    return out


def compress(words: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the words over old and new signs, and the two parts of each new one."""
    text = np.array([SIGNS.find(c) for c in "\n".join(words)], np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        n = len(SIGNS) + len(rules)
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * n + text[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < max(2, len(text) / WORTHWHILE):
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # Of overlapping pairs (in a run of one sign), every other one is replaced.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run) % 2 == 0]
        rules.append(divmod(int(pair), n))
        text[at] = n
        text = np.delete(text, at + 1)
    return np.split(text[text >= 0], np.cumsum(np.diff(np.flatnonzero(
        np.concatenate([[-1], text, [-1]]) < 0)) - 1)[:-1]), rules


def transfers(words: list[str]) -> list[Transfer]:
    """The transfer of each word, every new sign's being worked out once."""
    compressed, rules = compress(words)
    known = [transfer_of(s) for s in SIGNS]
    for a, b in rules:
        known.append(joined(known[a], known[b]))
    out = []
    for word in compressed:
        parts = [known[i] for i in word.tolist()]
        while len(parts) > 1:
            parts = [joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        out.append(parts[0])
    return out


def least_repair(segments: list[Transfer]) -> tuple[int, list[str]]:
    """The cost and the edits of each segment of a whole conversation."""
    whole = reduce(joined, segments, {(START, START): (0, "")})
    ended: Transfer = {}
    for (_, state), (cost, edits) in whole.items():
        missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[state]
        offer(ended, (START, START), cost + 3 * len(missing), (edits, missing))
    cost, edits = ended[START, START]
    _, *each, last = leaves(edits)
    return cost, [*each[:-1], each[-1] + last]


def with_roles(edits: list[str]) -> list[str]:
    """The edits with the roles that they give: U and A for new roles, u and a for inserted turns.

    Roles alternate up to the assistant's at the end.
    """
    text = np.frombuffer("".join(edits).encode(), np.uint8)
    from_end = np.cumsum((text != ord("D"))[::-1])[::-1]
    user = from_end % 2 == 0
    text = np.where(text == ord("R"), np.where(user, ord("U"), ord("A")), text)
    text = np.where(text == ord("I"), np.where(user, ord("u"), ord("a")), text)
    script, ends = text.astype(np.uint8).tobytes().decode(), np.cumsum([0, *map(len, edits)]).tolist()
    return [script[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


# -- over tables ----------------------------------------------------------------------------

def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their fault, sign and ``place``, an ascending number within a conversation."""
    text_key = F.md5(F.col("text").cast("binary"))
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(FIRST_TURN)).alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Equal turns are counted before they are exchanged, then numbered; only the first keeps its text.
    step = 1 << 16
    copies = (rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("low", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(step))))
              .withColumn("copy", F.explode(F.sequence("low", F.least(F.col("low") + step, "n") - 1))))
    key = [F.coalesce("conv_id", F.lit(0)).alias("_conv"), F.col("conv_id").isNull().alias("_none"),
           F.col("role").alias("_role"), text_key.alias("_text")]
    again = (rows.groupBy(*key).agg(F.min("turn").alias("_first"), F.max("turn").alias("_last"))
             .where("_first < _last").drop("_last"))
    names = ["_conv", "_none", "_role", "_text"]
    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(trimmed == "", "blank")
             .when((F.col("copy") > 0) | (F.col("turn") > F.col("_first")), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, ROLES, SIGNS[8:]))
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    order = ["conv_id", "turn", "role", "_start", "_text", "copy"]
    marked = (copies.select("*", *key).join(again, names, "left").withColumn("fault", fault)
              .select("conv_id", "turn", "role", F.left("text", F.lit(50)).alias("_start"), "_text", "copy", "fault",
                      sign.alias("sign"), F.when(F.col("copy") == 0, F.col("text")).alias("text")))
    return written(marked.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "turn", "role", "text", "fault", "sign",
                           F.monotonically_increasing_id().alias("place")), "conversation-turns")


def _segment_transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each segment's transfer as lists of 16 costs (null: impossible) and edits."""
    for batch in batches:
        words = batch["signs"].to_pylist()
        distinct = list(dict.fromkeys(words))
        costs, edits, illegal = {}, {}, {}
        for word, transfer in zip(distinct, transfers(distinct) if distinct else [], strict=True):
            cells = [transfer.get((a, b)) for a in range(4) for b in range(4)]
            costs[word] = [c and c[0] for c in cells]
            edits[word] = [c and "".join(leaves(c[1])) for c in cells]
            roles = [ROLES[SIGNS.index(s) % 4] for s in word]
            illegal[word] = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([costs[w] for w in words], pa.list_(pa.int64())),
             pa.array([edits[w] for w in words], pa.list_(pa.string())),
             pa.array([illegal[w] for w in words], pa.int64())],
            names=[*batch.schema.names, "costs", "edits", "illegal"])


def _whole_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, segments in zip(batch["conv_id"].to_pylist(), batch["segments"].to_pylist(), strict=True):
            cost, edits = least_repair([
                {divmod(i, 4): (c, e) for i, (c, e) in enumerate(zip(s["costs"], s["edits"], strict=True))
                 if c is not None} for s in segments])
            borders = [ROLES[SIGNS.index(a["last"]) % 4] + ROLES[SIGNS.index(b["first"]) % 4]
                       for a, b in zip(segments, segments[1:])]
            rows.append({"conv_id": conv, "cost": cost, "audit": "".join(edits),
                         "illegal": sum(s["illegal"] for s in segments) + sum(b not in LEGAL for b in borders),
                         "scripts": [{"place": s["place"], "script": e} for s, e in
                                     zip(segments, with_roles(edits), strict=True)]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
            ("scripts", pa.list_(pa.struct([("place", pa.int64()), ("script", pa.string())])))]))


def least_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of :func:`ordered_turns`: its cost, edits and illegal neighbours."""
    signs = F.array_sort(F.collect_list(F.struct("place", "sign")))
    segments = (turns.groupBy("conv_id", F.expr(f"place div {SEGMENT}").alias("segment"))
                .agg(F.min("place").alias("place"), F.array_join(F.transform(signs, lambda s: s["sign"]), "").alias("signs"))
                .select("conv_id", "place", "signs")
                .mapInArrow(_segment_transfers, "conv_id long, place long, signs string, costs array<long>, "
                                                "edits array<string>, illegal long"))
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.left("signs", F.lit(1)).alias("first"), F.right("signs", F.lit(1)).alias("last"),
        "costs", "edits", "illegal"))).alias("segments"))
    return written(whole.mapInArrow(
        _whole_repairs, "conv_id long, cost long, audit string, illegal long, "
                        "scripts array<struct<place: long, script: string>>"), "conversation-repairs")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id``, ``role`` and ``text``, in order of ``place`` and ``part``."""
    each = F.regexp_extract_all("script", F.lit("[ua]*[KUAD]([ua]*$)?"), F.lit(0))
    edits = (repairs.select(F.inline("scripts")).select("place", F.posexplode(each).alias("i", "edit"))
             .where("edit != 'D'").select((F.col("place") + F.col("i")).alias("place"), "edit"))

    def turn(letter: Column) -> Column:
        role = (F.when(letter == "K", F.col("role")).when(F.lower(letter) == "u", F.lit("user"))
                .otherwise(F.lit("assistant")))
        text = F.when(letter.isin("u", "a"), F.lit("")).otherwise(F.col("text"))
        return F.struct(role.alias("role"), text.alias("text"))

    letters = F.filter(F.split("edit", ""), lambda x: ~x.isin("D", ""))
    return (turns.join(edits, "place").select("conv_id", "place", F.posexplode(F.transform(letters, turn)))
            .select("conv_id", "place", F.col("pos").alias("part"), "col.role", "col.text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order."""
    current, digest = (), None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if (conv,) != current:
                done += [(*current, digest.hexdigest())] if digest else []
                current, digest = (conv,), hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], pa.int64()),
                                          "repaired_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(list(current), pa.int64()),
                                          "repaired_sha256": [digest.hexdigest()]})


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    ``audit`` holds the initials of all edits in order (Keep, Rerole, Delete, Insert) and
    ``repaired_sha256`` the digest of the repaired turns as lines ``role:text``. Conversations of
    which only ``expected`` knows the ``conv_id`` have no turns: nothing is wrong with them. A digest reads
    a conversation from end to end, so one task streams through each; nothing else does.
    """
    turns = ordered_turns(conversations)
    repairs = least_repairs(turns)
    numbered = F.when(F.col("turn") > FIRST_TURN, F.col("turn"))
    counts = turns.groupBy("conv_id").agg(
        (F.max(numbered) - F.min(numbered) + 1 - F.count_distinct(numbered)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    lines = repaired_turns(turns, repairs).select(
        "conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    ids = (conversations if expected is None else expected).select(F.col("conv_id").cast("long")).distinct()
    parts = [ids, counts, repairs.select("conv_id", "cost", "audit", "illegal"), digests]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in REPORT],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
