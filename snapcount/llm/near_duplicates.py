"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles overlap enough
(Jaccard similarity).  Candidates are found through hash tables whose keys
join several minhashes.  Instead of drawing fresh minhashes for every table,
two small collections of ``side`` hash groups each are drawn and every pair of
groups, one from each, makes a table: ``side * side`` tables cost only
``2 * side`` groups.  Candidates are confirmed on their full sets.
"""

from __future__ import annotations

from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_digest

from snapcount.llm.groups import linked_groups
from snapcount.llm.store import landed, stored
from snapcount.llm.words import hash_words, shingles, spaced_words

#: Minhashes per group and groups per collection.  A pair at similarity 0.85 is missed by all tables with a
#: chance of 2 * (1 - 0.85 ** 3) ** 9 = 0.04%, at 0.9 with 0.001%.
DEPTH, SIDE = 3, 9
#: Minhashes of which two bits each form the sketch that rules out candidates before their texts are fetched.
SKETCH = 64
#: Differing sketch bits up to which a pair is compared in full: at similarity 0.8 the mean is 12.8 and the
#: standard deviation 4.1, so this leaves more than five deviations.
SKETCH_BITS = 34
#: 64-bit words of the parity map, which bounds from below in how many shingles two sets differ.
PARITY = 8
#: Shares that the copies of one text are dealt into, so that no task gets them all.
SHARES = 64

_SIGNED = ("id long, n_shingles long, set_high long, set_low long, sketch_high long, sketch_low long, "
           "rows array<long>, columns array<long>, parity array<long>")


def _signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minhash of the set under each factor."""
    out = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        np.minimum(out, (found[i:i + 4096, None] * factors).min(axis=0), out=out)
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _group_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per group of minhashes, first those of one collection, then those of the other."""
    groups = signature[:2 * SIDE * DEPTH].reshape(2 * SIDE, DEPTH)
    folded = np.arange(2 * SIDE, dtype=np.uint64)
    for i in range(DEPTH):
        folded = _mixed(folded + groups[:, i])
    return folded.view(np.int64)


def _parity(found: np.ndarray) -> np.ndarray:
    """For each of some bits, whether an odd number of shingles falls on it.

    Shingles that two sets share cancel out, so their maps differ in no more bits than the sets in shingles.
    """
    odd = np.bincount((found % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(1).integers(0, 2 ** 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = np.arange(0, 64, 2, dtype=np.uint64)
    schema = pa.schema([(n, pa.int64()) for n in ("id", "n_shingles", "set_high", "set_low", "sketch_high", "sketch_low")]
                       + [(n, pa.list_(pa.int64())) for n in ("rows", "columns", "parity")])
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingles(hash_words(spaced_words(text.as_py())), words)
            if not len(found):
                rows.append((key, 0, 0, 0, 0, 0, [], [], []))
                continue
            signature = _mixed(_signature(found, factors))
            sketch = np.bitwise_or.reduce((signature & np.uint64(3)).reshape(2, 32) << shift, axis=1).view(np.int64)
            groups = _group_hashes(signature)
            whole = np.frombuffer(xxh3_128_digest(found.tobytes()), np.int64)
            rows.append((key, len(found), *whole.tolist(), *sketch.tolist(), groups[:SIDE], groups[SIDE:], _parity(found)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""
    last, left = None, None
    for batch in batches:
        keep = []
        for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
            if a != last:
                last, left = a, shingles(hash_words(spaced_words(text_a.as_py())), words)
            right = shingles(hash_words(spaced_words(text_b.as_py())), words)
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(left) + len(right) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    the row is that smallest id).  A text of fewer than ``words`` words is one
    shingle.  A null or blank text has no shingles and no links.  A row without
    an id stays alone, with a null component, and is kept.  Other columns are
    ignored.  Ids are expected to be unique; rows that share one share its group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(partial(_sign, words=words), _SIGNED), "signatures")

    # Equal sets are one item; the smallest id stands for them.  There may be any number of them, so they are
    # counted and later joined by share: a set has at most as many rows in ``shares`` as there are shares.
    whole = ["set_high", "set_low"]
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")
    shares = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*whole, share)
                    .agg(F.min("id").alias("twin"), F.count("*").alias("copies")), "copies")
    classes = shares.groupBy(*whole).agg(F.min("twin").alias("twin"), F.sum("copies").alias("copies"))
    items = stored(signed.join(classes.select(F.col("twin").alias("id")), "id", "left_semi").where("n_shingles > 0")
                   .select("id", "rows", "columns", "n_shingles", "sketch_high", "sketch_low", "parity"), "distinct")

    keys = F.expr("""flatten(transform(rows, (r, i) -> transform(columns, (c, j) ->
        struct(i * size(columns) + j as table, xxhash64(r, c) as key))))""")
    entries = items.select("id", F.explode(keys).alias("at")).select("id", "at.table", "at.key")

    def first_table(x, y):
        row, column = (F.coalesce(*[F.when(x(c)[i] == y(c)[i], i) for i in range(SIDE)]) for c in ("rows", "columns"))
        return row * SIDE + column

    def close(x, y):
        differing = sum((F.bit_count(x(c).bitwiseXOR(y(c))) for c in ("sketch_high", "sketch_low")), F.lit(0))
        apart = sum((F.bit_count(x("parity")[i].bitwiseXOR(y("parity")[i])) for i in range(PARITY)), F.lit(0))
        return ((100 * F.least(x("n_shingles"), y("n_shingles")) >= percent * F.greatest(x("n_shingles"), y("n_shingles")))
                & (differing <= SKETCH_BITS)
                & ((100 + percent) * apart <= (100 - percent) * (x("n_shingles") + y("n_shingles"))))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidates")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        needed = stored(texts.join(ids, "id", "left_semi"), "candidate-texts")
        for side in ("a", "b"):
            pairs = pairs.join(needed.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return (pairs.select("a", "b", "text_a", "text_b")
                .mapInArrow(partial(_confirm, words=words, percent=percent), "a long, b long"))

    groups = linked_groups(items, entries, first_table, close, similar)
    twins = (classes.join(groups, F.col("twin") == F.col("id"), "left")
             .where("copies > 1 or parent is not null")
             .select(*whole, F.coalesce("parent", "twin").alias("component_id")))
    twins = shares.select(*whole, "share").join(twins, whole)
    return (signed.select("id", "n_shingles", *whole, share).join(twins, [*whole, "share"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that repeat another one: one row of each group stays, all columns with it."""
    repeats = near_duplicate_groups(docs, percent, id_col=id_col, text_col=text_col).where("not kept").select(id_col)
    return docs.join(repeats, id_col, "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all documents, linking at a similarity of 0.85 or more."""
    return near_duplicate_groups(landed(spark, tables_dir, "documents"), percent=85)
