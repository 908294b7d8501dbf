"""Decontamination, mixing, token records and importance resampling on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapcount.llm.decontamination import benchmark_overlap, drop_contaminated
from snapcount.llm.importance import drop_unlikely, importance, shared_votes
from snapcount.llm.mixing import mixed_documents, sampled_copies, target_words
from snapcount.llm.token_records import Encoder, framed, read_token_records, token_records, unframed, write_token_records
from tests.llm.conftest import prose

BENCHMARK = "item_id long, text string"


def plain(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlap(text, items):
    words, hit, found = plain(text), set(), set()
    for item, other in items:
        other = plain(other)
        n = min(13, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def test_overlap_equals_sliding_every_window(spark, documents):
    rng = random.Random(3)
    items = [(i, " ".join(prose(i, rng.randrange(14, 60)))) for i in range(12)]
    items += [(100, "Four short words here"), (101, "solo"), (102, None), (103, " -- "), (5, items[5][1]), (104, items[3][1])]
    texts = [None, "", "--", "solo", "x " * 50000 + "Solo!"]
    for i in range(80):
        words = prose(500 + i, rng.randrange(1, 400))
        source = plain(items[rng.randrange(12)][1])
        n = rng.randrange(8, 20)            # around the 13 words that count
        start = rng.randrange(max(1, len(source) - n))
        at = rng.randrange(len(words))
        words[at:at] = source[start:start + n]
        if i % 9 == 0:
            words += ["four,", "SHORT", "words-here"]
        texts.append(" ".join(words))
    got = {r[0]: tuple(r)[1:] for r in benchmark_overlap(documents(texts), spark.createDataFrame(items, BENCHMARK)).collect()}
    assert got == {i: overlap(t, items) for i, t in enumerate(texts)}


def test_overlap_of_odd_tables(spark, documents):
    rows = [(None, "solo", None), (7, "solo", "s"), (7, "other words", "s"), (8, None, None)]
    bench = spark.createDataFrame([(None, "solo")], BENCHMARK)
    got = benchmark_overlap(documents(rows), bench).select("doc_id", "n_hit", "contaminated").collect()
    assert sorted(map(tuple, got), key=str) == [(7, 0, False), (7, 1, True), (8, 0, False), (None, 1, True)]
    assert benchmark_overlap(documents([]), bench).count() == 0
    assert benchmark_overlap(documents(rows), spark.createDataFrame([], BENCHMARK)).where("n_hit > 0").count() == 0
    clashing = documents(rows).selectExpr("*", "1 as id", "2 as items", "3 as n_words")
    assert drop_contaminated(clashing, bench).columns == clashing.columns


def test_contaminated_rows_without_an_id_or_with_a_shared_one(spark, documents):
    bench = spark.createDataFrame([(1, "solo")], BENCHMARK)
    rows = [(None, "solo", None), (None, "clean words", None), (None, None, None), (7, "solo", "s"), (7, "other words", "s"), (7, "solo", "t")]
    kept = drop_contaminated(documents(rows), bench).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == [(7, "other words"), (None, "clean words"), (None, None)]


def test_targets():
    assert target_words({"b": 100, "a": 100, None: 100}, (5, 2, 1), 3) == {"a": 187.5, "b": 75.0, None: 37.5}
    capped = target_words({"a": 10, "b": 500, "c": 490}, (5, 2, 1), 3)
    assert capped["a"] == 30 and capped["b"] == pytest.approx(970 * 2 / 3) and capped["c"] == pytest.approx(970 / 3)
    assert target_words({}, (5, 2, 1), 3) == {} and target_words({"a": 0}, (5,), 3) == {"a": 0.0}


def test_mix_comes_near_its_targets(spark, documents):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 300])), rng.choice("aaaaabc") if i % 50 else None) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "v " * 900, "lone")]
    docs = documents(rows)
    got = sampled_copies(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: r["size"] for r in got}[5000] == 0
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    for r in got:
        assert abs(taken[r.source] - r.target) <= 900
    assert sorted(map(tuple, sampled_copies(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, got), key=str)
    clashing = docs.selectExpr("*", "1 as copies", "2 as id", "3 as size")
    mixed = mixed_documents(clashing)
    assert mixed.columns == clashing.columns and mixed.count() == sum(r.copies for r in got)
    assert sampled_copies(documents([])).count() == 0


def test_token_records_round_trip(spark, documents, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain_tokenizer = Tokenizer.from_file(path)
    texts = ["Hello  world's\n\n end ", None, "", "naïve 　 日本語 12345 !!?", "a<|endoftext|>b", "\t\r\n", "word " * 20000,
             *(" ".join(prose(i, 50)) for i in range(40))]
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = plain_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records(documents(texts).repartition(6), path).collect())) == expected
    index = write_token_records(documents(texts), str(tmp_path / "tokens"), path, 2)
    one = read_token_records(index.where("id = 3"), str(tmp_path / "tokens")).first()       # a read through the index alone
    assert plain_tokenizer.decode(np.frombuffer(one.payload, "<u4")[:-1].tolist()) == texts[3]
    assert token_records(documents([]), path).count() == 0
    assert token_records(documents([(None, "x", None), (2, "x", "s"), (2, "x", "s")]), path).count() == 3


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    """Made-up texts, some with words that end in white space or start with it, get the ids that they have on their own."""
    calls, learn = [], Encoder._learn
    monkeypatch.setattr(Encoder, "_learn", lambda self, words: calls.append(words) or learn(self, words))
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"first \nstart{i} middle{i} \nnext{i} end{i}\n" for i in range(50)] + [" x", "x ", "a\n b", "a \n b", None]
    whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, f"<u{encoder.width}").tolist() for ids in encoder.ids(pa.array(texts))] == whole
    assert len(calls) == 1


def test_damaged_records_are_refused():
    import io
    record = framed(b"payload")
    assert unframed(io.BytesIO(record)) == b"payload"
    for at in range(len(record)):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            unframed(io.BytesIO(bytes(damaged)))


def test_importance_separates_held_out_documents(spark, documents):
    rng = random.Random(2)
    bad = ["grubble", "snorfle", "wexing"]          # made-up words that only unwanted text holds
    texts, kinds = [], []
    for i in range(600):
        words = prose(i, 80)
        kinds.append(2 if i % 4 == 0 else 1)
        if kinds[-1] == 2:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(bad)
        texts.append(" ".join(words))
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i % 3], "doc_id long, kind int")
    got = {r.doc_id: r for r in importance(docs, labels, 2).collect()}
    held_out = range(0, 600, 3)
    assert np.mean([got[i].kept == (kinds[i] == 1) for i in held_out]) > 0.97
    assert sum(r.kept for r in importance(docs, labels, 2, keep=100).collect()) == 100
    assert importance(docs, labels.limit(0), 2).where("kept").count() == 602
    assert importance(documents([]), labels, 2).count() == 0


def test_junk_that_no_label_describes_is_dropped(spark, documents):
    """Made-up symbols and digits, of which no document has a label."""
    texts = [" ".join(prose(i, 80)) for i in range(400)]
    junk = [" ".join(random.Random(i).choice("#@~^|") * 2 + str(random.Random(i * j).randrange(99)) for j in range(80)) for i in range(200)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 400, 2)], "doc_id long, kind int")
    kept = {r.doc_id for r in importance(documents([*texts, *junk]), labels, 2).where("kept").collect()}
    assert not kept & set(range(400, 600)) and len(kept) >= 380     # the draw is random


def test_only_near_copies_share_a_vote(spark, documents):
    common = prose(1, 100)
    texts = [" ".join(common + prose(50 + i, 60)) for i in range(20)]       # unlike texts with many word pairs in common
    docs = documents([*texts, texts[0], texts[0] + " more"]).select(F.col("doc_id").alias("id"), "text")
    got = {r.id: r.vote for r in shared_votes(docs, docs.select("id", F.lit(1).alias("kind")), 1).collect()}
    assert got == {i: 1 / 3 if i in (0, 20, 21) else 1.0 for i in range(22)}


def test_unlikely_documents_without_an_id_are_dropped(spark, documents):
    good = [(i, " ".join(prose(i, 80)), "s") for i in range(300)]
    poor = [(i, "zq zx " * 40 + f"zj{i}", "s") for i in range(300, 600)]
    labels = spark.createDataFrame([(i, 1 if i < 300 else 2) for i in range(600)], "doc_id long, kind int")
    docs = documents([*good, *poor, (None, "zq zx " * 40 + "zj7", "s"), (None, good[0][1], "s")])
    kept = drop_unlikely(docs, labels, 2)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.where("doc_id is null").collect()] == [good[0][1]]
