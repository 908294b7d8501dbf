r"""Pseudonyms for personal data that keep its format.

Card, phone and identity numbers, dates, network and mail addresses are found by
pattern and validated, then replaced by a keyed permutation of all values of the
same format.  Equal values get equal pseudonyms, so documents stay linked, and
whoever holds the key can undo it.  The permutation is a Feistel network: a value
is cut in two, and each half in turn is shifted by a keyed hash of the other.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapcount.llm.store import landed

ROUNDS = 8
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

#: Country codes of phone numbers: zones with one digit, then codes with two; all others have three.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Kinds in the order in which they are looked for: name and pattern.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "card": r"(?<![0-9A-Za-z+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9/-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9/-])",
    "identity": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}"
             r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![0-9A-Za-z])",
}


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: str, kind: str, step: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on all arguments."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def _shifted(half: Column, stream: Column) -> Column:
    """Each letter and digit moved on within its alphabet by two hexadecimal digits of the stream, used in turn."""
    def move(at):
        by, char = _number(F.substr(stream, F.pmod(at - 1, F.lit(32)) * 2 + 1, F.lit(2))), F.substr(half, at, F.lit(1))
        out = char
        for letters in (_LOWER, _UPPER, _DIGITS):
            place = F.instr(F.lit(letters), char)
            out = F.when(place > 0, F.substr(F.lit(letters), (F.pmod(place - 1 + by, F.lit(len(letters))) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out
    places = F.when(F.length(half) > 0, F.sequence(F.lit(1), F.length(half))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, move), "")


def _permuted_text(value: Column, key: str, kind: str) -> Column:
    """A string of letters and digits permuted among those with the same kinds of characters in the same places."""
    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), cut).alias("a"), F.substr(value, cut + 1, F.length(value)).alias("b"))

    def step(halves, i):
        return F.when(i % 2 == 0, F.struct(halves["a"].alias("a"), _shifted(halves["b"], _keyed(key, kind, i, halves["a"])).alias("b"))) \
            .otherwise(F.struct(_shifted(halves["a"], _keyed(key, kind, i, halves["b"])).alias("a"), halves["b"].alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: F.concat(h["a"], h["b"]))


def _permuted_number(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A number from 0 to left * right - 1, permuted in that range."""
    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).cast("long").alias("b"))

    def step(halves, i):
        def by(half):
            return _number(F.substr(_keyed(key, kind, i, half), F.lit(1), F.lit(12)))
        return F.when(i % 2 == 0, F.struct(halves["a"].alias("a"), F.pmod(halves["b"] + by(halves["a"]), right).cast("long").alias("b"))) \
            .otherwise(F.struct(F.pmod(halves["a"] + by(halves["b"]), left).cast("long").alias("a"), halves["b"].alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: h["a"] * right + h["b"])


def _refilled(form: Column, digits: Column) -> Column:
    """The text with its digits replaced in turn."""
    chars = F.filter(F.split(form, ""), lambda c: c != "")
    start = F.struct(F.lit(1).alias("next"), F.lit("").alias("out"))
    return F.aggregate(chars, start, lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
        (s["next"] + 1).alias("next"), F.concat(s["out"], F.substr(digits, s["next"], F.lit(1))).alias("out")))
        .otherwise(F.struct(s["next"].alias("next"), F.concat(s["out"], c).alias("out"))), lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    """The sum of which a card number's check digit makes a multiple of ten; ``digits`` include it."""
    def add(total, i):
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """Valid numbers become valid numbers: all but the check digit are permuted, and it is computed anew."""
    def replace(digits):
        body = _permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _with(body, lambda b: _refilled(value, F.concat(b, F.pmod(-_luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))))
    return _with(_digits(value), lambda d: F.when(_luhn(d) % 10 == 0, replace(d)).otherwise(value))


def _date(value: Column, key: str) -> Column:
    """Dates are permuted within their century, which has 92 * 397 (from 1900) or 75 * 487 days (from 2000)."""
    late = value >= "2000"
    first = F.when(late, F.lit("2000-01-01")).otherwise(F.lit("1900-01-01")).cast("date")
    parsed = F.try_to_date(value, "yyyy-MM-dd")
    day = F.datediff(parsed, first).cast("long")
    moved = _permuted_number(day, F.when(late, 75).otherwise(92).cast("long"), F.when(late, 487).otherwise(397).cast("long"), key, "date")
    return F.coalesce(F.date_format(F.date_add(first, moved.cast("int")), "yyyy-MM-dd"), value)


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = sum((parts[i].cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0).cast("long"))
    half = F.lit(65536).cast("long")
    return _with(_permuted_number(number, half, half, key, "ip"),
                 lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, 24 - 8 * i), F.lit(256)).cast("string") for i in range(4)]))


def _email(value: Column, key: str) -> Column:
    return F.concat(_permuted_text(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def _plain_number(kind: str):
    return lambda value, key: _refilled(value, _permuted_text(_digits(value), key, kind))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; however a number is spaced, its digits become the same ones."""
    code = F.regexp_extract(value, _COUNTRY, 0)
    return _with(code, lambda c: F.concat(c, _plain_number("phone")(F.substr(value, F.length(c) + 1, F.length(value)), key)))


_REPLACE = {"email": _email, "card": _card, "ip": _ip, "date": _date, "identity": _plain_number("identity"), "phone": _phone}


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in all texts by pseudonyms.

    Returns one row per input row: the id, the new ``text`` (null stays null)
    and ``n_email``, ``n_card``, ``n_ip``, ``n_date``, ``n_identity`` and
    ``n_phone``, the values found.  Numbers that fail their check (card check
    digit, calendar) stay as they are and count too.  Mail addresses keep their
    domain, phone numbers their country code.  Ids may repeat or be null; other
    columns are ignored.  An empty key is an error.
    """
    if not key:
        raise ValueError("pseudonyms need a key: without one, anybody could undo them")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for kind, pattern in KINDS.items():
        possible = F.col("text").contains("@") if kind == "email" else F.col("text").rlike("[0-9][0-9() ./-]{5}")
        rows = rows.withColumn("found", F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                               .otherwise(F.array().cast("array<string>")))
        new = _all_replaced(kind, key)
        text = F.when(F.size("found") > 0, F.array_join(F.zip_with(
            F.split("text", pattern, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")).otherwise(F.col("text"))
        rows = rows.withColumns({"text": text, f"n_{kind}": F.size("found").cast("long")})
    return rows.select(F.col("id").alias(id_col), "text", *[f"n_{kind}" for kind in KINDS])


def _all_replaced(kind: str, key: str) -> Column:
    return F.transform("found", lambda value: _REPLACE[kind](value, key))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace personal data in all documents, with the key from ``spark.snapcount.pseudonym.key``.

    Where that is unset, a random key is drawn and forgotten: pseudonyms then agree within this result only, and nobody can undo them.
    """
    return pseudonymise(landed(spark, tables_dir, "documents"), spark.conf.get("spark.snapcount.pseudonym.key", None) or token_hex(32))
