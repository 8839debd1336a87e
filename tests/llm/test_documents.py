"""Document operators against plain versions of what they compute, odd rows included."""

import hashlib
import os
import random
import re
import time
import weakref
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.llm import (
    decontamination,
    language,
    packing,
    personal_data,
    quality_rules,
    quality_score,
    repeated_text,
    sharding,
    simhash,
    token_files,
)
from tallystar.llm.char_tagger import char_codes
from tallystar.llm.tokens import WordEncoder, default_tokenizer
from tallystar.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    """The stored odd rows, and made-up ones: nulls, no words, copies, and a very long text."""
    rows = [(None, "no id", None, None, None, "x"), (7, None, None, None, None, None), (7, "", "en", "s", 0, "x"),
            (7, "", "en", "s", 0, "x"), (8, " \n\t ", "en", None, 3, "x"), (9, "中文 mot   !", "fr", "s", 9, "x"),
            (10, "long and longer " * 20000, "en", "s", 1, "x"), (11, "long and longer " * 20000, "en", "s", 1, "x")]
    stored = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    docs = stored.withColumn("score", F.lit("kept")).unionByName(spark.createDataFrame(rows, SCHEMA))
    path = new_run_dir(spark, "test-documents")
    docs.write.parquet(path)
    return spark.read.parquet(path)


@cache
def whole_text_tokenizer():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return tokenizer


def ids_of(text, end):
    return [*whole_text_tokenizer().encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_agrees_with_the_tokenizer_on_random_text():
    draw = random.Random(1)
    letters = list("ab's 1,.\n\t   éß\x0b\x1c\x00 ʰ中 ")
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [[*e.ids, 2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(default_tokenizer())
    for _ in range(2):  # the second time, words are known
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts, 2)] == want


def test_words_are_put_together_from_their_runs():
    # Made-up words with marks, digits and numbers that patterns take for letters.
    draw = random.Random(5)
    letters = [*"abé中_$.,-'3²½٣\n\u0301", "word", "Word", " ", " ", " "]
    texts = ["x " + "".join(draw.choice(letters) for _ in range(draw.randint(1, 40))) for _ in range(5000)]
    want = [e.ids for e in Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(default_tokenizer())
    for _ in range(3):  # the second time, words are kept
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want

    encoder, asked = WordEncoder(default_tokenizer()), []
    library = encoder._library_ids
    encoder._library_ids = lambda texts: asked.extend(texts) or library(texts)
    encoder.encode(["x apple### pear### plum.\nFig###"])
    assert asked == ["x", "###", ".\n"]


def test_token_files_round_trip(spark, odd):
    folder = new_run_dir(spark, "test-tokens")
    files = token_files.write_token_files(odd, folder, default_tokenizer())
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r["start"])
    rows = odd.select("doc_id", "text").collect()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    small = [r for r in rows if len(r[1] or "") < 5000]
    have = {(r["doc_id"], bytes(r["ids"])) for r in got}
    assert all((i, np.array(ids_of(t, 2), "<u4").tobytes()) in have for i, t in small)


def test_packing_holds_every_id_once(spark, odd):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    docs.write.parquet(path := new_run_dir(spark, "test-packing"))
    docs = spark.read.parquet(path)
    pieces = packing.pack(docs, default_tokenizer()).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    own, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert own == {i: ids_of(t, 1) for i, t in texts.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert filled.get(p["sequence_id"], 0) == p["offset"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == packing.LENGTH for s, n in filled.items() if s < len(filled) - 1)


def test_packing_follows_given_shares():
    sizes = np.array([0, 40960, 40960])
    schedule = packing.Schedule(sizes, np.array([1, 3, 1]), 256)
    slots = np.arange(160)
    at = [schedule.place(np.full(160, q), slots) for q in (1, 2)]
    assert sorted(np.concatenate(at).tolist()) == list(range(0, 81920, 256))
    assert abs((at[0] < 20480).sum() - 60) <= 1


def test_larger_sources_enter_every_sequence():
    draw = np.random.default_rng(3)
    sizes = np.concatenate([[0], draw.integers(90_000, 110_000, 20), [900]])
    shares = np.maximum(1, sizes)
    schedule = packing.Schedule(sizes, shares, packing.slot_size(shares, packing.LENGTH))
    held = np.zeros((len(sizes), -(-sizes.sum() // packing.LENGTH)), np.int64)
    for q, n in enumerate(sizes.tolist()):
        if n:
            _, _, size, at = packing.cut(schedule, packing.LENGTH, np.array([q]), np.array([0]), np.array([n]))
            np.add.at(held[q], at // packing.LENGTH, size)
    assert held.sum() == sizes.sum()
    assert (held[1:21, :-1].T > 0.4 * packing.LENGTH * sizes[1:21] / sizes.sum()).all()


def test_every_given_share_counts(spark):
    # Made-up documents: two large sources, a small one, and one without a name.
    rows = [(i, "some plain words " * 40, s) for i, s in enumerate(["a"] * 90 + ["b"] * 80 + ["c"] * 40 + [None] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, default_tokenizer(), {"c": 0.3, None: 0.2}, max_queues=3).collect()
    held = Counter()
    for p in pieces:
        if p["sequence_id"] < 5:
            held[rows[p["doc_id"]][2]] += p["length"] / (5 * packing.LENGTH)
    assert abs(held["c"] - 0.3) < 0.05 and abs(held[None] - 0.2) < 0.05
    assert held["a"] > 0.2 and held["b"] > 0.15


def test_sharding_gives_exact_sizes_and_keeps_rows(odd):
    n = odd.count()
    got = sharding.shuffle_into_shards(odd, 7, bucket_rows=20).collect()
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in got) == sorted(
        (str(r[0]), r[1] or "") for r in odd.select("doc_id", "text").collect())
    for shard in range(7):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(n // 7 + (shard < n % 7)))


def test_matrix_rows_add_up():
    counts, buckets = np.array([5, 0, 17, 8]), np.array([10, 10, 6, 4])
    rows = np.array([sharding.matrix_row(counts, buckets, p, 3) for p in range(4)])
    assert rows.sum(axis=1).tolist() == counts.tolist()
    assert rows.sum(axis=0).tolist() == buckets.tolist()


def test_draws_from_very_many_rows_follow_the_exact_law():
    rng = np.random.default_rng(5)
    drawn = np.array([sharding.split_draw(rng, np.array([10, 2 * 10**9]), 10**8) for _ in range(3000)])
    assert (drawn.sum(axis=1) == 10**8).all()
    for k, chance in enumerate((0.5987, 0.3151, 0.0746)):  # 10 rows, each taken with a chance of 5 %
        assert abs((drawn[:, 0] == k).mean() - chance) < 0.04


def test_near_duplicates_match_all_pairs(odd):
    got = simhash.near_duplicate_groups(odd.select("doc_id", "text")).collect()
    prints = np.array([int(r["fingerprint"], 16) for r in got], np.uint64)
    group = np.arange(len(got))
    for i in range(len(got)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.RADIUS):
            group[group == group[j]] = group[i]
    for g in set(group.tolist()):
        rows = [got[i] for i in np.flatnonzero(group == g)]
        ids = [r["doc_id"] for r in rows if r["doc_id"] is not None]
        assert {r["component_id"] for r in rows} == {min(ids, default=None)}


def test_too_large_buckets_lose_no_link(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(64)}
    while len(values) < 400:
        values.add(draw.choice([*values]) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    rows = sorted((simhash.signed(m), simhash.signed(v & m), simhash.signed(v))
                  for m in simhash.covering_masks() for v in values)
    import pyarrow as pa
    batches = [pa.RecordBatch.from_pydict(dict(zip(("mask", "key", "fingerprint"), map(list, zip(*rows[i:i + 37], strict=True)),
                                                   strict=True))) for i in range(0, len(rows), 37)]
    parent = {simhash.signed(v): simhash.signed(v) for v in values}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    while batches:
        todo = set()
        for out in simhash.link_buckets(iter(batches), limit=5):
            for r in out.to_pylist():
                if r["other"] is None:
                    todo.add((r["mask"], r["fingerprint"] & r["mask"], r["fingerprint"]))
                else:
                    parent[top(r["fingerprint"])] = top(r["other"])
        rows = sorted(todo)
        batches = [pa.RecordBatch.from_pydict({"mask": [r[0] for r in rows], "key": [r[1] for r in rows],
                                               "fingerprint": [r[2] for r in rows]})] if rows else []
    assert len({top(x) for x in parent}) == 1


def test_repeated_bytes_match_plain_search(odd):
    rows = [tuple(r) for r in odd.where("length(text) < 20000 or text is null").select("doc_id", "text").collect()]
    spark = odd.sparkSession
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path := new_run_dir(spark, "test-repeats"))
    got = repeated_text.without_repeats(spark.read.parquet(path)).collect()
    seen, want = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - repeated_text.LENGTH + 1):
            piece = data[s:s + repeated_text.LENGTH]
            if piece in seen:
                gone[s:s + repeated_text.LENGTH] = True
            seen.add(piece)
        want.append((str(i), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()))
    assert sorted((str(r["doc_id"]), r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in got) == sorted(want)


def test_benchmark_items_with_edits_are_found(spark, odd):
    # Made-up items; the second document holds one with three edits.
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a boxing potion."
    benchmark = spark.createDataFrame([(1, item), (2, "short"), (3, None), (None, item), (4, "")], "item_id long, text string")
    changed = item.replace("quick", "quikc").replace("seven", "sevn").upper().replace(" ", "\n ")
    docs = spark.createDataFrame([(1, f"so {item} it is"), (2, f"so {changed} it is"), (3, "a short text"),
                                  (4, "nothing of the kind"), (5, None), (6, item[:40])], "doc_id long, text string")
    got = decontamination.find_benchmark_items(docs, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert {(r[0], r[1], r[2]) for r in got} == {(1, 1, 0), (2, 1, 3), (3, 2, 0)}
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).where("size(leaks) > 0").isEmpty()


def test_part_of_a_benchmark_item_is_found(spark):
    # A made-up item; the documents hold its first 85 %, its last 85 % with an edit, and a few words.
    item = ("A farmer has nineteen sheep and sells all but seven of them at the market on Monday. How many "
            "sheep are left in the barn when the farmer comes home, and how many were sold that day?")
    most = len(item) * 85 // 100
    texts = [f"so {item[:most]} or not", f"so {item[-most:].replace('barn', 'brn')}", f"so {item[:40]} or not"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()}
    assert got == {0: [5], 1: [5], 2: []}


def test_large_benchmarks_are_indexed_block_by_block(spark, odd, data_dir, monkeypatch):
    benchmark = spark.read.parquet(os.path.join(data_dir, "odd", "benchmark.parquet"))
    docs = odd.where("length(text) < 20000 or text is null")

    def finds():
        found = decontamination.find_benchmark_items(docs, benchmark)
        return sorted((str(r["doc_id"]), r["text"] or "", sorted(map(tuple, r["leaks"]))) for r in found.collect())

    want, indexes, alive = finds(), [], []

    build = decontamination.BenchmarkIndex.__post_init__

    def watched(index):
        build(index)
        indexes.append(weakref.ref(index))
        alive.append(sum(x() is not None for x in indexes))

    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(decontamination.BenchmarkIndex, "__post_init__", watched)
    assert finds() == want and any(leaks for *_, leaks in want)
    assert len(alive) > 2 and max(alive) == 1


def test_patterns_match_plain_regular_expressions():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    draw = random.Random(2)
    for _ in range(5000):
        text = "".join(draw.choice("12@.a+- (") for _ in range(40))
        assert personal_data.pattern_spans(text) == [
            (k, *m.span()) for k in range(4) for m in re.finditer(patterns[k], text) if personal_data.CHECKS[k](m[0])]


def test_tagger_adds_unusual_numbers_and_leaves_clean_text(odd):
    tagger = personal_data.train_tagger(odd)
    # Made-up contact data.
    texts = ["call the (716) 555-8176 or onti", "licensed under version 2.0 only", "write fnmi.24@mail4.example.com now"]
    found = [personal_data.settled(t, personal_data.pattern_spans(t), f)
             for t, f in zip(texts, personal_data.tagged_spans(texts, tagger), strict=True)]
    assert found == [[(3, 9, 23)], [], [(0, 6, 31)]]
    clean = personal_data.redacted(odd, tagger)
    assert clean.count() == odd.count() and clean.columns == odd.columns


def test_long_spans_are_joined_from_their_windows():
    class Capitals:
        """Tags runs of capitals, at signs and the blanks around them as emails."""

        def tag(self, windows):
            tags = np.where(np.isin(windows, char_codes("ABCDEFGHIJKLMNOPQRSTUVWXYZ@_")), 2, 0)
            tags[:, 1:][(tags[:, 1:] == 2) & (tags[:, :-1] == 0)] = 1
            return tags

    # A made-up address, at every place relative to the windows.
    email = "A" * 40 + "_@_" + "B" * 37
    for before in range(100, 150):
        text = "." * before + email + "." * 100
        found = personal_data.tagged_spans([text], Capitals())[0]
        assert personal_data.settled(text, [], found) == [(0, before, before + len(email))]


def test_language_on_held_out_documents(spark, mid_root):
    got = language.document_languages(spark, mid_root).join(
        spark.read.parquet(f"{mid_root}/documents.parquet"), "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.97


def test_unlabelled_texts_pass_the_language_stage(spark, data_dir):
    rows = [(1, "plain words", None, "s", 11, None), (2, "слова", None, "s", 5, None), (3, "12 + 3", None, "s", 6, None),
            (4, None, None, "s", None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), data_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_quality_models_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("crc32(cast(doc_id as string)) % 5 = 0")
    scored = quality_score.document_quality(spark, root).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).head()[0] > 0.97
    kept = quality_rules.document_quality_rules(spark, root).join(labels, "doc_id").where("not base_failed")
    assert kept.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).head()[0] > 0.97


def test_quality_counts():
    line = "one two three four five six seven eight"
    assert quality_rules.counts(f"{line}\n{line}\n \n# é".encode()) == (18, 2 * 32 + 2, 1, 1, 16)
    assert quality_rules.counts(b"") == (0, 0, 0, 0, 0)


def test_pipeline_takes_odd_and_empty_tables(spark, odd, data_dir):
    root = os.path.join(data_dir, "odd")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before = docs
            stage(spark, docs, root).write.parquet(path := new_run_dir(spark, "test-stage"))
            docs = spark.read.parquet(path)
            assert docs.columns == before.columns and docs.count() <= before.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() >= docs.count()


def test_each_token_file_is_read_by_its_own_task(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    folder, merging = new_run_dir(spark, "test-tokens"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)  # else so few documents go to one file
    files = token_files.write_token_files(docs, folder, default_tokenizer())
    n = files.count()
    spark.conf.set(merging, True)
    read = token_files.read_token_files(files, folder).groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    assert len(read) == n == 8


def test_long_monotonous_texts_take_little_time():
    """Made-up texts that are hard to search: one sign, and nothing but phone numbers."""
    begun = time.monotonic()
    index = decontamination.BenchmarkIndex([(1, b"see " + b"-" * 40 + b" above"), (2, b"-" * 40)])
    assert [h[:2] for h in index.matches(["-" * 200_000])[0]] == [(1, 0)]
    text = " ".join(f"+49 30 {i:07d}" for i in range(20_000))
    known = personal_data.pattern_spans(text)
    found = [(3, i, i + 12) for i in range(0, len(text) - 12, 14)]
    assert personal_data.settled(text, known, found) == sorted(known)
    assert time.monotonic() - begun < 30


def test_signs_that_are_not_letters():
    assert not any(map(language.has_letter, ["", "½ ² ①", "12 _ !", "٣"]))
    assert all(map(language.has_letter, ["½ a", "é", "中"]))


def test_stages_keep_the_values_of_columns_with_their_own_names(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(60).withColumns(
        {c: F.concat(F.lit("own "), F.col("doc_id").cast("string")) for c in ("score", "lang_pred", "leaks")})
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, small_root)
        rows = kept.collect()
        assert kept.columns == docs.columns and len(rows) > 30
        assert all(r[c] == f"own {r['doc_id']}" for r in rows for c in ("score", "lang_pred", "leaks"))
