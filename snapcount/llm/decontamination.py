"""Finding benchmark text in training documents by winnowing.

Winnowing keeps, of the hashes of all short word runs, the smallest one in each
sliding window.  Two texts that share ``span`` words in a row then share a kept
hash, their fingerprint of that window.  Each task looks its documents'
fingerprints up in a filter of those of the benchmark; the windows around the
hits are then joined with the items' windows, which confirms every shared span
and tells where it lies.  Texts themselves are never shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapcount.llm.rejects import text_hash, without
from snapcount.llm.store import landed, stored
from snapcount.llm.words import hash_runs, hash_words, plain_words

#: Size of the filter of benchmark fingerprints that every task gets: 2 ** 26 bits (8 MB), whatever the benchmark's size.
FILTER_BITS = 26

_HITS = pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int32()), ("fingerprint", pa.int64()), ("span", pa.int64())]))


def fingerprinted_spans(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint and the hash of every run of ``span`` words, given the words' hashes."""
    spans, run = hash_runs(hashes, span), (span + 1) // 2
    if not len(spans):
        return spans, spans
    return np.lib.stride_tricks.sliding_window_view(hash_runs(hashes, run), span - run + 1).min(axis=1), spans


def _item_spans(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """(item_id, n, fingerprint, span) for the items' runs of words; a short item has one, its own fingerprint."""
    for batch in batches:
        names, sizes, found = [], [], [np.empty((2, 0), np.uint64)]
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            hashes = hash_words(plain_words(text.as_py()))
            n = min(span, len(hashes))
            if n:
                found.append(np.unique(fingerprinted_spans(hashes, n) if n == span else [hash_runs(hashes, n)] * 2, axis=1))
                names += [name] * found[-1].shape[1]
                sizes += [n] * found[-1].shape[1]
        fingerprints, spans = np.concatenate(found, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int32()), pa.array(fingerprints),
                                          pa.array(spans)], ["item_id", "n", "fingerprint", "span"])


def _document_spans(batches: Iterator[pa.RecordBatch], span: int, short: list[int], known) -> Iterator[pa.RecordBatch]:
    """(id, text_hash, n_words, hits) for each document; hits are the runs whose fingerprint may be one of an item."""
    bits = known.value
    for batch in batches:
        counts, sizes, hits = [], [0], []
        for text in batch.column(2):
            hashes = hash_words(plain_words(text.as_py()))
            before = len(hits)
            for n in (span, *short):
                fingerprints, spans = fingerprinted_spans(hashes, n) if n == span else [hash_runs(hashes, n)] * 2
                place = fingerprints & np.uint64(2 ** FILTER_BITS - 1)
                at = np.flatnonzero(bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                hits += zip(at.tolist(), [n] * len(at), fingerprints[at].view(np.int64).tolist(), spans[at].view(np.int64).tolist())
            counts.append(len(hashes))
            sizes.append(sizes[-1] + len(hits) - before)
        columns = list(zip(*hits)) or [()] * 4
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _HITS.value_type)], fields=list(_HITS.value_type))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)], ["id", "text_hash", "n_words", "hits"])


def _filter_of(spans: DataFrame) -> np.ndarray:
    """The fingerprints as a bit map; Spark sets the bits, so no more than the map itself is fetched."""
    place = F.col("fingerprint").bitwiseAND(2 ** FILTER_BITS - 1)
    words = (spans.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(fingerprint & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(2 ** FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _covered(spans: str) -> Column:
    """How many words lie in at least one of the spans (at, n)."""
    def add(state, span):
        end = span["at"] + span["n"]
        return F.struct((state["hit"] + F.greatest(F.lit(0), end - F.greatest(span["at"], state["end"]))).alias("hit"),
                        F.greatest(end, state["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
                       add, lambda state: state["hit"])


def _overlaps(docs: DataFrame, benchmark: DataFrame, span: int, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """The columns of :func:`benchmark_overlap` and the ``text_hash``."""
    text = F.col(text_col).cast("binary")
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).cast("binary").alias("item_text"))
    spans = stored(items.mapInArrow(partial(_item_spans, span=span), "item_id string, n int, fingerprint long, span long").distinct(),
                   "item-spans")
    short = [r[0] for r in spans.where(F.col("n") < span).select("n").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_filter_of(spans))
    # Stored, so that the row numbers stay the same however often they are read.
    found = stored(docs.select(F.col(id_col).cast("long").alias("id"), text_hash(text_col).alias("text_hash"), text.alias("text"))
                   .mapInArrow(partial(_document_spans, span=span, short=short, known=known),
                               "id long, text_hash long, n_words long, hits array<struct<at:long,n:int,fingerprint:long,span:long>>")
                   .withColumn("row", F.monotonically_increasing_id()), "document-spans")
    same = ["fingerprint", "span"]
    hits = stored(found.select("row", F.inline("hits")).join(spans.select(*same).distinct(), same, "left_semi"), "shared-spans")
    covered = hits.groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("spans")).select("row", _covered("spans").alias("n_hit"))
    names = (hits.select("row", *same).distinct().join(spans, same).select("row", "item_id").distinct()
             .groupBy("row").agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item_id")), ",").alias("names")))
    return (found.drop("hits").join(covered, "row", "left").join(names, "row", "left")
            .select("id", "n_words", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_hit", "n_items")],
                    F.sha2(F.coalesce("names", F.lit("")), 256).alias("items_sha256"), "text_hash")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 13, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How many words of each document lie in a passage of ``span`` words that a benchmark item holds too.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  An item of fewer than ``span`` words must occur as a whole.  Returns
    one row per document: its id, ``n_words``, ``n_hit`` (words in shared
    passages), ``n_items`` (distinct items that share one), ``items_sha256``
    (their sorted ids, joined by commas and hashed) and ``contaminated`` (at
    least one word in twenty is hit).  Null and blank texts on either side have
    no words and match nothing; repeated items count once.  Rows that share an
    id are judged each by their own text.  Other columns are ignored.
    """
    return (_overlaps(docs, benchmark, span, id_col, text_col, item_col, item_text_col)
            .select(F.col("id").alias(id_col), "n_words", "n_hit", "n_items", "items_sha256", "contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated with benchmark text, with all their columns.

    Rows that share an id, or have none, are judged each by their own text.
    """
    return without(docs, _overlaps(docs, benchmark, 13, id_col, text_col, "item_id", "text").where("contaminated"), id_col, text_col)


def benchmark_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against all benchmark items for shared spans of 13 words."""
    return benchmark_overlap(landed(spark, tables_dir, "documents"), landed(spark, tables_dir, "benchmark"))
