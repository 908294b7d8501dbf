"""Choosing documents by importance resampling over hashed n-gram models.

A model of the target text and models of raw text give the share of documents
that hold each hashed n-gram.  Raw text is a mixture: of the kinds that are
labelled, and of whatever else the documents without a label hold, so junk that
no label describes counts as well.  A document's importance weight is its
likelihood as target text over its likelihood as raw text.  Adding Gumbel noise to the log weights and
taking the largest ones draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

import re
from functools import partial
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapcount.llm.rejects import text_hash, without
from snapcount.llm.store import landed, stored
from snapcount.llm.words import hash_runs, hash_words, spaced_words

#: Hash buckets of the n-gram models, which bounds what is broadcast.
BUCKETS = 2 ** 20
#: Standard deviations by which an n-gram's frequency must differ between two kinds of text to tell them apart.
TELLING = 4.5
#: Log ratio from which an n-gram speaks against the target.  Lesser ones add up over long texts and only tell how rich they are.
AGAINST = 2.0
#: Share of documents that are taken to be of no labelled kind before their text is seen.
UNKNOWN = 0.01
#: Of so many labelled documents one is held out of the models; these set the cut when no number is given.
HELD_OUT = 5
#: Unwanted documents kept that weigh as much as one wanted document lost, in shares of each.
LOSS = 5

_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")


def ngrams(text: bytes | None) -> np.ndarray:
    """Distinct buckets of a text's tokens, of the four bytes that each starts with, and of how many pairs repeat a token.

    Other pairs are left out: each is too rare to tell, and together they only tell how rich a text is.
    """
    tokens = _TOKEN.findall(text or b"")
    words = np.fromiter(map(crc32, tokens), np.int64, len(tokens))
    starts = {t[:4] for t in tokens}
    starts = np.fromiter(map(crc32, starts), np.int64, len(starts)) * 0x2545F491 >> 5
    repeats = [10 * int((words[1:] == words[:-1]).sum()) // len(words)] if len(words) else []      # in tenths
    return np.unique(np.concatenate([words, starts, np.array(repeats, np.int64)]) % BUCKETS)


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key per text that close copies mostly share and other texts don't: four minhashes of its runs of five words."""
    factors = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    for batch in batches:
        keys = []
        for text in batch.column(1):
            words = hash_words(spaced_words(text.as_py()))
            runs = hash_runs(words, min(5, len(words))) if len(words) else np.zeros(1, np.uint64)
            keys.append([(runs * f).min() for f in factors])
        if keys:
            keys = np.array(keys, np.uint64)
            high, low = (keys[:, :2] + keys[:, 2:] * factors[0]).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(high), pa.array(low)], ["id", "high", "low"])


def shared_votes(texts: DataFrame, labels: DataFrame, kinds: int) -> DataFrame:
    """(id, kind, vote) of all documents: copies of one kind share one vote.  Without a label the kind is ``kinds`` + 1."""
    keys = stored(texts.where("id is not null").mapInArrow(_copy_keys, f"id {dict(texts.dtypes)['id']}, high long, low long")
                  .join(labels, "id", "left").fillna(kinds + 1, ["kind"]), "copy-keys")
    groups = stored(keys.groupBy("high", "low", "kind").agg((1 / F.count("*")).alias("vote")).where("vote < 1"), "copy-groups")
    return stored(keys.join(groups, ["high", "low", "kind"], "left").select("id", "kind", F.coalesce("vote", F.lit(1.0)).alias("vote")),
                  "votes")


def _count(batches: Iterator[pa.RecordBatch], kinds: int) -> Iterator[pa.RecordBatch]:
    """Per kind of text, the weight of the task's documents (the last bucket) and of those that hold each n-gram."""
    counts = np.zeros((kinds, BUCKETS + 1))
    for batch in batches:
        for text, kind, weight in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            counts[kind - 1, ngrams(text.as_py())] += weight
            counts[kind - 1, -1] += weight
    for kind in range(kinds):
        used = np.flatnonzero(counts[kind])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), kind)), pa.array(counts[kind][used])],
                                         ["bucket", "kind", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    ratios, shares = model.value
    for batch in batches:
        weights = []
        for text in batch.column(1):
            # Log-likelihood of each kind against that of the target, which comes first.
            against = ratios[:, ngrams(text.as_py())].sum(axis=1, dtype=np.float64)
            top = against.max()
            weights.append(-top - np.log(np.exp(against - top) @ shares))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weights, pa.float64())],
                                         ["id", "text_hash", "log_weight"])


def fit(docs: DataFrame, labels: DataFrame, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios of each kind's n-gram frequencies to the target's (kind x bucket), and the kinds' shares.

    ``docs``: id, text; ``labels``: id, kind from 1 (the target) to ``kinds``.  All documents count; those without a
    label make one more kind.  Copies share one vote, so that a text is not telling for being copied often.
    """
    names = [f"n_{kind}" for kind in range(kinds + 1)]
    # Always the same join, since a table of votes per document grows with the documents.
    table = stored(docs.join(shared_votes(docs, labels, kinds).hint("merge"), "id").select("text", "kind", "vote")
                   .mapInArrow(partial(_count, kinds=kinds + 1), "bucket long, kind long, n double")
                   .groupBy("bucket").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0.0)).alias(name)
                                            for kind, name in enumerate(names)]), "ngrams")
    row = table.where(F.col("bucket") == BUCKETS).first()
    total = np.array([row[name] if row else 0.0 for name in names])
    ratios = np.zeros((kinds + 1, BUCKETS), np.float32)
    for kind in range(1, kinds + 1):
        if not total[0] or not total[kind]:
            continue
        part = float(total[kind] / (total[0] + total[kind]))
        n, both = F.col(names[kind]), F.col("n_0") + F.col(names[kind])
        ratio = F.log((n + part) / float(total[kind])) - F.log((F.col("n_0") + 1 - part) / float(total[0]))
        # Only telling n-grams leave the executors; buckets bound their number.
        telling = (table.where((F.col("bucket") < BUCKETS) & (ratio > AGAINST)
                               & (n - both * part > TELLING * F.sqrt(both * part * (1 - part) + 0.25)))
                   .select("bucket", ratio.alias("ratio")).toPandas())
        ratios[kind, telling["bucket"].to_numpy(np.int64)] = telling["ratio"].to_numpy(np.float32)
    labelled = total[:kinds]
    known = labelled / labelled.sum() if labelled.sum() else np.full(kinds, 1 / kinds)
    return ratios, np.append(known * (1 - UNKNOWN), UNKNOWN)


def _wanted(rows: DataFrame, held_out: DataFrame) -> int:
    """How many documents to draw: those above the weight that parts the held-out wanted documents best from the others."""
    step = F.floor(F.greatest(F.least("log_weight", F.lit(50.0)), F.lit(-50.0)) * 10)
    counts = sorted(rows.join(held_out, "id").groupBy(step.alias("step"))
                    .agg(F.count_if(F.col("kind") == 1), F.count_if(F.col("kind") > 1)).collect())
    good, bad = (sum(row[i] for row in counts) for i in (1, 2))
    if not bad:     # nothing to part from: keep all that weighs as much as some wanted document
        cut = min((at for at, n_good, _ in counts if n_good), default=-500) - 1
        return rows.where(step > cut).count()
    best, cut, lost, kept = bad, -501, 0, bad       # in unwanted documents kept
    for at, n_good, n_bad in counts:
        lost, kept = lost + n_good, kept - n_bad
        if kept + LOSS * lost * bad / max(good, 1) < best:
            best, cut = kept + LOSS * lost * bad / max(good, 1), at
    return rows.where(step > cut).count()


def _drawn(docs: DataFrame, labels: DataFrame, kinds: int, keep: int | None, seed: int,
           id_col: str, text_col: str, kind_col: str) -> DataFrame:
    """(id, text_hash, log_weight, kept) of all documents."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), text_hash(text_col).alias("text_hash"))
    labels = (labels.where(F.col(kind_col).between(1, kinds) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(kind_col).alias("kind")))
    held_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    ratios, shares = fit(texts, labels if keep is not None else labels.where(~held_out), kinds)
    model = spark.sparkContext.broadcast((ratios, shares))
    schema = f"id {dict(texts.dtypes)['id']}, text_hash long, log_weight double"
    noise = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(2.0 ** 53) + F.lit(2.0 ** -54)
    rows = stored(texts.mapInArrow(partial(_weigh, model=model), schema)
                  .withColumn("draw", F.col("log_weight") - F.log(-F.log(noise))), "weights")
    if keep is None:
        keep = _wanted(rows, labels.where(held_out))
    return rows.select("id", "text_hash", "log_weight", (F.col("draw") >= _cut(rows, keep)).alias("kept"))


def importance(docs: DataFrame, labels: DataFrame, kinds: int, keep: int | None = None, seed: int = 0,
               id_col: str = "doc_id", text_col: str = "text", kind_col: str = "kind") -> DataFrame:
    """Weigh all documents and draw ``keep`` of them by their weights.

    ``labels`` gives some documents' kind: 1 for target text, 2 to ``kinds`` for
    other sorts.  Returns one row per input row: the id, ``log_weight`` and
    ``kept``.  Without ``keep``, as many are drawn as lie above the weight that
    parts labelled documents best which the models haven't seen.  Null and empty texts weigh 0 in logs, like average raw text.
    Without any labels all weights are equal and all documents are kept.  Rows with the same id and text
    get the same verdict, and ties at the cut are kept.
    """
    return (_drawn(docs, labels, kinds, keep, seed, id_col, text_col, kind_col)
            .select(F.col("id").alias(id_col), "log_weight", "kept"))


def _cut(rows: DataFrame, keep: int) -> float:
    """The ``keep``-th largest draw, found by counting in ever finer steps instead of sorting."""
    low, step = -1e6, 1e3
    wide = F.greatest(F.least("draw", F.lit(1e6)), F.lit(low))
    for _ in range(4):
        level = F.floor((wide - low) / step)
        steps = rows.where((wide >= low) & (wide < low + 2001 * step)).groupBy(level.alias("level")).count()
        for at, n in sorted(steps.collect(), reverse=True):
            if keep <= n:
                break
            keep -= n
        else:
            return float("-inf")
        low, step = low + at * step, step / 2000
        rows = rows.where((wide >= low) & (wide < low + 2000 * step))
    return low


def labelled_kinds(labels: DataFrame) -> DataFrame:
    """Kinds of labelled documents: 1 good, 2 poor in quality, 3 toxic."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 3).when(F.col("quality") == 0, 2)
                         .when(F.col("quality") == 1, 1).alias("kind"))


def chosen_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh all documents against the labelled good ones and choose as many as seem good."""
    return importance(landed(spark, tables_dir, "documents"), labelled_kinds(landed(spark, tables_dir, "labels")), kinds=3)


def drop_unlikely(docs: DataFrame, labels: DataFrame, kinds: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are drawn, with all their columns."""
    return without(docs, _drawn(docs, labels, kinds, None, 0, id_col, text_col, "kind").where("not kept"), id_col, text_col)
