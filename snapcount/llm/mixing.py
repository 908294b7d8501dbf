"""Mixing sources to target weights by systematic sampling.

Every document gets an expected number of copies.  These are summed up along
the documents of its source, shifted by one random offset, and a document is
taken once for each whole number that its step crosses.  The documents of a
source are lined up by size, so each size is taken at the same rate and the
words taken come close to the target.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapcount.llm.store import landed, stored

#: Blocks per size class into which a source is cut, so that a source of any share of the rows is ranked in parallel.
BLOCKS = 256


def target_words(sizes: dict, weights: Sequence[float], most: float) -> dict:
    """Words to take per source: all words shared out by weight, none above ``most`` times its source's size.

    Sources get the weights in turn, ordered by name with null last.  What a
    source cannot take is shared among the others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, out, left = set(names), {}, float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def sampled_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``source``, ``size`` (words),
    ``source_size`` and ``target`` (words that its source has and should give)
    and ``copies``.  No document is taken more than ``most`` times, rounded up.
    A null source is a source of its own; a null text has no words.  The same
    rows and seed give the same mix; rows alike in id and size may swap copies.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    # Block numbers rise with size; within a size class a hash deals the rows out.
    sized = sized.withColumn("class", F.floor(8 * F.log2(F.col("size") + F.lit(1.0)))) \
        .withColumn("block", F.col("class") * BLOCKS + F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BLOCKS))).drop("class")
    sized = stored(sized, "sizes")

    # One row per source and block: bounded by the sources, whatever the number of documents.
    blocks = sized.groupBy("source", "block").agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    blocks = stored(blocks, "blocks")
    sizes = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("words")).collect()}
    goals = spark.createDataFrame([(s, sizes[s], t) for s, t in target_words(sizes, weights, most).items()],
                                  "goal_source string, source_size long, target double")
    before = (blocks.withColumn("before", F.sum("rows").over(Window.partitionBy("source").orderBy("block")) - F.col("rows"))
              .join(goals, F.col("source").eqNullSafe(F.col("goal_source")))
              .select("goal_source", F.col("block").alias("goal_block"), "before", "source_size", "target"))

    ranked = sized.withColumn("place", F.row_number().over(Window.partitionBy("source", "block").orderBy("size", "id")))
    joined = ranked.join(before, F.col("source").eqNullSafe(F.col("goal_source")) & (F.col("block") == F.col("goal_block")))
    # All documents of a source expect the same number of copies, so the sum up to one is its place times that number.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(2.0 ** 53)
    last = F.col("before") + F.col("place")
    copies = F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)
    return joined.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    taken = (sampled_copies(docs, weights, most, seed, id_col, text_col, source_col).where("copies > 0")
             .groupBy(F.col(id_col).alias("taken_id")).agg(F.max("copies").alias("taken_copies")))
    again = F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int")))
    return (docs.join(taken, docs[id_col].eqNullSafe(F.col("taken_id")))
            .select(*[docs[c] for c in docs.columns], again.alias("taken_copy")).drop("taken_copy"))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, weighing the sources 5, 2 and 1 in turn: each document's size and the words taken of it."""
    return (sampled_copies(landed(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
