"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learnt without labels.

Each rule looks at one statistic of a document and votes good, poor or not at
all.  Expectation maximisation estimates from how the
rules agree how often each is right, and gives every pattern of votes its probability of being
good.  Everything per document runs as built-in SQL functions; only the counts
of vote patterns, at most three to the power of the rules, reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapcount.llm.store import landed, stored

#: Rules: a statistic, the range in which they vote good, and the wider range outside of which they vote poor.
RULES = (
    ("word_chars / n_words", (3.0, 10.0), (2.0, 15.0)),
    ("n_symbols / n_words", (0.0, 0.05), (0.0, 0.2)),
    ("n_upper / word_chars", (0.0, 0.2), (0.0, 0.5)),
    ("n_shouts / n_words", (0.0, 0.05), (0.0, 0.2)),
    ("n_dup_lines / n_lines", (0.0, 0.1), (0.0, 0.3)),
    ("n_repeat_words / n_words", (0.0, 0.2), (0.0, 0.4)),
    ("n_distinct / sqrt(n_words)", (4.0, 1e9), (2.5, 1e9)),
    ("n_marks / word_chars", (0.0, 0.08), (0.0, 0.15)),
    ("n_lone / n_words", (0.0, 0.1), (0.0, 0.3)),
)

#: What is expected of a rule before any votes are seen: how often it gives each vote on good and on poor documents.
EXPECTED = ({1: 0.9, 0: 0.08, -1: 0.02}, {1: 0.5, 0: 0.2, -1: 0.3})
#: Documents that this expectation counts for.
WEIGHT = 20

_SPACE = r"[\x20\x09-\x0D]+"
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _without(column: str, characters: str) -> Column:
    """Number of the characters in a text."""
    return F.length(column) - F.length(F.translate(column, characters, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules use, one row per document; all are 0 for a null text.

    ``n_repeat_words`` counts the words that lie in a run of three words found more than once in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.filter(F.split("text", _SPACE), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # Runs as (hash, place), sorted, so that equal runs are neighbours.
    runs = F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), "
                  "(w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) as run, i as place))")
    rows = rows.select(
        "id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _without("text", "#*$%&|<>").cast("long").alias("n_symbols"), _without("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
        _without("text", "!").alias("n_shouts"), _without("text", _MARKS).alias("n_marks"),
        F.size(F.filter("words", lambda w: F.length(w) == 1)).alias("n_lone"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"), F.sort_array(runs).alias("runs"))
    repeated = F.expr("""array_sort(filter(transform(runs, (r, i) -> if(
        r.run = get(runs, i - 1).run or r.run = get(runs, i + 1).run, r.place, null)), p -> p is not null))""")
    rows = rows.withColumn("places", repeated).drop("runs")
    covered = F.expr("aggregate(places, struct(-3 as last, 0L as n), (s, p) -> struct(p as last, s.n + least(3, p - s.last) as n), s -> s.n)")
    return rows.withColumn("n_repeat_words", covered).drop("places")


def vote(statistic: str, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """1 for good, -1 for poor, 0 for no vote, which includes statistics that divide by zero."""
    value = F.expr(" / ".join([statistic.split(" / ")[0], f"nullif({statistic.split(' / ')[1]}, 0)"]))
    return F.when(value.between(*good), 1).when(~value.between(*fair), -1).otherwise(0)


def learn(patterns: dict[tuple, int], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Share of good documents, and per rule and vote the log odds that it adds for good.

    Expectation maximisation over vote patterns; how often a rule gives each vote is learnt apart for
    good and for poor documents.  It starts from documents being good unless a rule votes poor.  A rule
    whose poor votes others seldom share then turns out to be mistaken on good documents.
    """
    n_rules = len(next(iter(patterns), ()))
    good = {p: 0.1 if -1 in p else 0.9 for p in patterns}
    share, odds = 0.8, [{v: 0.0 for v in (-1, 0, 1)} for _ in range(n_rules)]
    for _ in range(rounds if patterns else 0):
        parts = [{p: n * good[p] for p, n in patterns.items()}, {p: n * (1 - good[p]) for p, n in patterns.items()}]
        totals = [sum(part.values()) for part in parts]
        share = (totals[0] + 8) / (sum(totals) + 10)
        for rule in range(n_rules):
            for v in (-1, 0, 1):
                often = [(sum(n for p, n in part.items() if p[rule] == v) + WEIGHT * expected[v]) / (total + WEIGHT)
                         for part, total, expected in zip(parts, totals, EXPECTED)]
                odds[rule][v] = log(often[0]) - log(often[1])
        good = {p: 1 / (1 + exp(-log(share / (1 - share)) - sum(o[v] for o, v in zip(odds, p)))) for p in patterns}
    return share, odds


def judge_quality(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents that are probably good.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``good`` (the probability).  Texts of under 50 words, null ones
    included, and those of which more than half the words are repeated runs fail
    outright and do not vote.  Ids may repeat or be null; other columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = [f"vote_{i}" for i in range(len(RULES))]
    rows = text_statistics(docs, id_col, text_col).withColumn("base_failed", failed)
    rows = stored(rows.select("*", *[vote(*rule).alias(name) for name, rule in zip(votes, RULES)]), "votes")
    patterns = {tuple(r[:-1]): r[-1] for r in rows.where("not base_failed").groupBy(*votes).count().collect()}
    share, learnt = learn(patterns)
    odds = F.lit(log(share / (1 - share)))
    for name, added in zip(votes, learnt):
        odds = odds + F.when(F.col(name) == 1, added[1]).when(F.col(name) == 0, added[0]).otherwise(added[-1])
    good = 1 / (1 + F.exp(-odds))
    return rows.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", (~F.col("base_failed") & (good >= least)).alias("kept"), good.alias("good"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(landed(spark, tables_dir, "documents"))
