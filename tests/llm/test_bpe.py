"""Speculative encoding and decoding against the tokenizer library."""

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from tallystar.llm import bpe
from tallystar.llm.tokens import WordEncoder, default_tokenizer


def random_texts(n):
    draw = random.Random(4)
    letters = [*"aeinrst's 1,.\n\t   éß\x0b\x00中€", "<|endoftext|>", " the", "ing"]
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(n)]


def test_both_encoders_agree_with_the_library_on_random_texts():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [*random_texts(4000), "a" * 3000, "-" * 20001, " " * 999, "<|endoftext|>", "x <|endoftext|>  y"]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for encoder in (bpe.SpeculativeEncoder(default_tokenizer()), WordEncoder(default_tokenizer())):
        for _ in range(2):  # the second time, words are known
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_only_words_with_an_incompatible_pair_are_merged():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    merged = []

    def merge(word):
        merged.append(word)
        return [t.id for t in tokenizer.model.tokenize(word)]

    speculation = bpe.Speculation(default_tokenizer(), merge)
    draw = random.Random(2)
    words = ["".join(draw.choice("aeinrsth") for _ in range(draw.randint(1, 14))) for _ in range(3000)]
    ids, begins = speculation.encode(words)
    proposed, first = speculation.propose(words)
    for i, word in enumerate(words):
        want = [t.id for t in tokenizer.model.tokenize(word)]
        assert ids[begins[i]:begins[i + 1]].tolist() == want
        assert (word in merged) == (proposed[first[i]:first[i + 1]].tolist() != want)
    assert 0 < len(merged) < len(words)


def test_round_trip_of_odd_rows(spark):
    texts = [*random_texts(200), None, "", "same", "same", "long text " * 50000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    encoded = bpe.encode_texts(docs, default_tokenizer())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in bpe.decode_ids(encoded, default_tokenizer()).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["decoded"] == (row["text"] or "") == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), default_tokenizer()).count() == 0
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, default_tokenizer()).collect()}
    for row in encoded.collect():
        found = digests[row["doc_id"]]
        assert found["n_tokens"] == len(row["ids"]) // 4 and found["decoded"] == "kept"
        assert found["ids_sha256"] == hashlib.sha256(row["ids"]).hexdigest()
        assert found["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_any_ids_decode_as_the_library_does(spark):
    draw = np.random.default_rng(5)
    rows = [(draw.integers(0, 50257, draw.integers(0, 9)).astype("<u4").tobytes(),) for _ in range(500)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = bpe.decode_ids(spark.createDataFrame([*rows, (None,)], "ids binary"), default_tokenizer()).collect()
    assert [r["decoded"] for r in got] == [
        tokenizer.decode(np.frombuffer(r["ids"] or b"", "<u4").tolist(), skip_special_tokens=False) for r in got]
