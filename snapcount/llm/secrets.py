r"""Finding secrets in text: known forms by pattern, others by how random they look.

Credentials in a known form (assigned to a telling name, cloud access keys, long
hexadecimal strings) are found by patterns.  Other long tokens are judged by two
Markov models of characters, one of random strings and one of ordinary
identifiers; a token is a secret too if some stretch of it, such as the end of a
path, has a high log-likelihood ratio.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapcount.llm.store import landed

#: Forms in the order in which spans with the same start are listed: name, pattern, group to measure, its least length.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
)
RANDOM = "random"
#: Characters that the models tell apart; a pair is a place in a square table.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CHARS = "[A-Za-z0-9+/_=-]"
#: Tokens long enough to be judged by the models; access keys and hexadecimal strings lie within such tokens too.
_LONG = rf"(?<!{_CHARS}){_CHARS}{{16,}}+"
_KNOWN = "AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

_SPAN = "struct<start:int,place:int,stop:int,kind:string>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, place: int, kind: str, pattern: str, wanted, possible: Column) -> Column:
    """Where ``possible`` holds, spans of the leftmost non-overlapping matches that ``wanted`` accepts, from the lengths of matches and of the text between."""
    def measured(found: Column) -> Column:
        steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                           lambda match, gap: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), wanted(match).alias("take")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

        def step(state, x):
            begin, stop = state["at"] + x["gap"], state["at"] + x["gap"] + x["size"]
            span = F.struct(begin.alias("start"), F.lit(place).alias("place"), stop.alias("stop"), F.lit(kind).alias("kind"))
            return F.struct(stop.alias("at"), F.when(x["take"], F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))
        return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda s: s["out"])).otherwise(F.array().cast(f"array<{_SPAN}>"))
    found = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return _bound(found, measured)


def _prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text, its long tokens and, per form, whether the text can hold it: most texts are read just once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.regexp_extract_all(text, F.lit(_LONG), F.lit(0)).alias("long"))
    known = F.exists("long", lambda t: t.rlike(_KNOWN))
    return rows.select("*", (F.col("text").contains("=") | F.col("text").contains(":")).alias("may_assign"),
                       known.alias("may_access"), known.alias("may_hex"))


def _pair_places(token: Column) -> Column:
    """Table places of a token's pairs of neighbouring characters."""
    n = len(ALPHABET)
    places = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return _bound(places, lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * n + b))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of each character following another.

    ``samples``: token, secret (boolean).  Where samples are few, the random model falls back on all
    characters being equally likely, the ordinary one on how often each occurs.  Known secrets are mostly
    hexadecimal, so half of the random model's weight is equal for all characters; a twentieth of the
    ordinary one's is, so that no single character decides.
    """
    n = len(ALPHABET)
    known = samples.where(F.length("token") > 1).select("secret", F.explode(_pair_places(F.col("token"))).alias("pair"))
    counts = {(r.secret, r.pair): r["count"] for r in known.where("pair >= 0").groupBy("secret", "pair").count().collect()}
    single = [sum(counts.get((False, first * n + c), 0) for first in range(n)) for c in range(n)]
    usual = [0.05 / n + 0.95 * (s + 1) / (sum(single) + n) for s in single]
    ratios = []
    for first in range(n):
        random, ordinary = ([counts.get((secret, first * n + c), 0) for c in range(n)] for secret in (True, False))
        # 20 characters in advance keep a few samples from teaching their own letters.
        ratios += [log(0.5 / n + 0.5 * (r + 20 / n) / (sum(random) + 20)) - log(0.05 / n + 0.95 * (o + 20 * u) / (sum(ordinary) + 20))
                   for r, o, u in zip(random, ordinary, usual)]
    return ratios


def _sample(secret: bool, token: Column) -> Column:
    return F.struct(token.alias("token"), F.lit(secret).alias("secret"))


def samples_from(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labelled samples out of the documents themselves: secrets in a known form, and long tokens of whole words and numbers."""
    secret = F.concat(*[F.when(F.col(f"may_{kind}"), F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
                        .otherwise(F.array().cast("array<string>")) for kind, pattern, group, _ in FORMS])
    rows = _prepared(docs, id_col, text_col).select("long", secret.alias("secret"))
    known = F.filter("secret", lambda t: F.length(t) >= 12)
    others = F.filter("long", lambda t: ~t.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]"))
    labelled = [F.transform(tokens, partial(_sample, flag)) for tokens, flag in ((known, True), (others, False))]
    return rows.select(F.explode(F.concat(*labelled)).alias("sample")).select("sample.*")


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 10.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each document.

    Returns one row per input row: the id, ``n_assign``, ``n_access``,
    ``n_hex`` and ``n_random``, ``base_sha256`` (digest of the spans in known
    forms) and ``spans``: ``kind:start:end`` of all spans by start, joined by
    commas, counted in code points with the end exclusive.  Tokens with a letter of
    which some stretch has a summed log-likelihood ratio of at least ``least``
    are ``random`` spans unless a known form covers part of them.  A null text is
    an empty one; ids may repeat or be null; other columns are ignored.
    """
    table = F.expr("cast(split('" + ",".join(f"{r:.4f}" for r in ratios) + "', ',') as array<double>)")
    rows = _prepared(docs, id_col, text_col)
    text = F.col("text")

    def long_enough(pattern, group, size):
        return lambda match: F.length(F.regexp_extract(match, pattern, group)) >= size

    def looks_random(token):
        # The best stretch ends somewhere: the sum up to each place starts anew wherever it falls below 0.
        def step(state, pair):
            run = F.greatest(state["run"] + F.get(table, pair), F.lit(0.0))
            return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))
        start = F.struct(F.lit(0.0).alias("run"), F.lit(0.0).alias("best"))
        return token.rlike("[A-Za-z]") & (F.aggregate(_pair_places(token), start, step, lambda s: s["best"]) >= least)

    found = rows.select("id", *[_spans(text, place, kind, pattern, long_enough(pattern, group, size), F.col(f"may_{kind}")).alias(kind)
                                for place, (kind, pattern, group, size) in enumerate(FORMS)],
                        _spans(text, len(FORMS), RANDOM, _LONG, looks_random,
                               F.exists("long", looks_random)).alias("guessed"))
    found = found.withColumn("base", F.array_sort(F.concat(*[kind for kind, *_ in FORMS])))
    new = F.filter("guessed", lambda g: ~F.exists("base", lambda b: (b["start"] < g["stop"]) & (g["start"] < b["stop"])))
    found = found.withColumn("new", new)

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(F.col("id").alias(id_col), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS],
                        F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "new"))).alias("spans"), F.size("new").cast("long").alias("n_random"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with the models trained on the documents' own known secrets and identifiers."""
    docs = landed(spark, tables_dir, "documents")
    return find_secrets(docs, train(samples_from(docs)))
