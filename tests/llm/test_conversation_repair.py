"""Least repairs against trying all repairs, and the tables built from them."""

import hashlib
import random
from itertools import product

import pytest

from tallystar.llm import conversation_repair as repair


def sound(roles):
    """Whether the roles, ``?`` being a user or an assistant, are or can be made sound."""
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (len(rest) > 0 and len(rest) % 2 == 0 and all(
        r in ("?", "ua"[i % 2]) for i, r in enumerate(rest)))


def cheapest(turns):
    """Try all edits of all turns, given as (role, fault), with up to two turns inserted anywhere."""
    found = []
    for edits in product(*["D" if fault in ("blank", "duplicate") else "DKR" for _, fault in turns]):
        price = sum({"D": 4, "K": 0, "R": 3}[e] + 3 * (e != "D" and fault == "truncated")
                    for e, (_, fault) in zip(edits, turns, strict=True))
        for inserted in product(range(3), repeat=len(turns) + 1):
            roles, audit = "?" * inserted[0], "I" * inserted[0]
            for e, (role, _), n in zip(edits, turns, inserted[1:], strict=True):
                roles += {"D": "", "K": role, "R": "?"}[e] + "?" * n
                audit += e + "I" * n
            if sound(roles):
                found.append((price + 3 * sum(inserted), audit))
    return min(found)


FAULTS = [None, "truncated", "blank"]


def sign(role, fault):
    return repair.SIGNS["suao".index(role) + 4 * FAULTS.index(fault)]


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(3)
    words = [[(draw.choice("suao"), draw.choice([None, None, *FAULTS])) for _ in range(draw.randint(1, 4))]
             for _ in range(250)]
    signs = ["".join(sign(*t) for t in w) for w in words]
    for word, transfer in zip(words, repair.transfers(signs), strict=True):
        cost, edits = repair.least_repair([transfer])
        assert (cost, "".join(edits)) == cheapest(word)


def test_segments_join_to_the_repair_of_the_whole():
    draw = random.Random(4)
    for _ in range(40):
        word = "".join(draw.choice("uauauasoUA12") for _ in range(draw.randint(2, 400))) + "ua" * draw.randint(0, 200)
        whole = repair.least_repair(repair.transfers([word]))
        parts = repair.least_repair(repair.transfers([word[i:i + 7] for i in range(0, len(word), 7)]))
        assert whole[0] == parts[0] and "".join(whole[1]) == "".join(parts[1])


def test_compression_shares_signs_and_keeps_the_words():
    words = ["ua" * 40, "sua" + "ua" * 20, "uuuuuuu", "a", "uaua"]
    compressed, rules = repair.compress(words)

    def spelled(i):
        if i < len(repair.SIGNS):
            return repair.SIGNS[i]
        return "".join(map(spelled, rules[i - len(repair.SIGNS)]))

    assert ["".join(map(spelled, w.tolist())) for w in compressed] == words
    assert sum(map(len, compressed)) < 20


def plain_report(rows):
    """One conversation's report, row by row; only for few turns."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1] or " ", fault))
    cost, audit = cheapest(turns)
    kept, at = [], 0
    for edit in audit:
        role, text = rows[at][2:] if edit != "I" else (None, "")
        at += edit != "I"
        if edit != "D":
            kept.append((role if edit == "K" else None, text))
    first = 1 if kept and kept[0][0] and kept[0][0][0] == "s" else 0
    lines = [f"{role or ('user', 'assistant')[(i - first) % 2]}:{text}" for i, (role, text) in enumerate(kept)]
    numbers = [t for known, t, *_ in rows if known]
    faults = [f for _, f in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment", [repair.SEGMENT, 2])
def test_reports_equal_the_plain_ones(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    draw = random.Random(segment)
    # Made-up turns with every fault.
    texts = ["Yes.", "No!\n", "cut off", "", " \t", None, "Été?", "Yes."]
    talks = {i: [(draw.choice([None, 0, 1, 2, 3, 9]), draw.choice(["system", "user", "assistant", "tool", "", None]),
                  draw.choice(texts)) for _ in range(draw.randint(1, 4))] for i in [None, *range(60)]}
    rows = [(i, *turn, "own") for i, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    expected = spark.createDataFrame([(i,) for i in [*talks, 1000]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(frame, expected).collect()}
    assert got.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: plain_report(turns) for i, turns in talks.items()}


def test_empty_table_and_a_long_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair.repair_report(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(40000)]
    row = repair.repair_report(spark.createDataFrame([*rows, (1, 7, "assistant", "Turn 7.")], schema)).first()
    assert (row["duplicate"], row["cost"], len(row["audit"]), row["audit"].count("D")) == (1, 4, 40001, 1)
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows)
    assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
