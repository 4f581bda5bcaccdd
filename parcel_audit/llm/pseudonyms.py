"""Replace personal values in texts by keyed pseudonyms of the same format.

Found are payment card numbers that pass the Luhn test, phone numbers, US social
security numbers, IPv4 addresses, calendar dates, e-mail addresses and long
hexadecimal secrets. The digits (or letters, octets, days) of a value go through
a Feistel network under a secret key: the positions form two halves, and in each
round one half is shifted by amounts derived from the key and the other half.
That is a permutation of all values of the format, so equal values get equal
pseudonyms in every document, different values get different ones, and the
spacing, punctuation, letter case, check digit and e-mail domain stay valid.
A permuted value that its format doesn't allow is permuted again until it is
allowed. A phone number or date has one pseudonym however it is written.
Numbers that fail their validation are left as they are.

Dates with slashes are read month first, or day first where that gives no date.

Defined results: a null text stays null, texts without such values are returned
unchanged, equal rows give equal rows, and all other columns stay as they are,
whatever their names. Texts are searched whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.sources.tables import read_table

DEMO_KEY = "rotate-me"   # callers pass their own secret, or set it in the session
KEY_SETTING = "spark.pseudonyms.key"
ROUNDS = 8
MOST_WALKS = 40          # fewer than one value in 10**17 is still not allowed after so many permutations
FIRST_DAY = "1900-01-01"
DAY_RADICES = (270, 271)   # 73,170 days: 1900-01-01 to 2100-05-02, every one a valid date

NAME_CHARACTER = r"[\p{L}\p{N}._%+\-]"
PATTERNS = {
    "email": rf"(?<!{NAME_CHARACTER}){NAME_CHARACTER}++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "secret": r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,64}(?![A-Za-z0-9])",
    "date": r"(?<![0-9./\-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
            r"|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![0-9])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "ssn": r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])",
    "card": r"(?<![0-9])[0-9](?:[ \-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .\-]?)?\([0-9]{2,4}\)[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .\-]?[0-9]{2,4}){2,5}(?![0-9])"
             r"|(?<![0-9.\-])(?:1[ .\-])?[0-9]{3}([ .\-])[0-9]{3}\1[0-9]{4}(?![0-9\-])",
}
DATE_FORMATS = (("-", "yyyy-M-d"), (".", "d.M.yyyy"), ("/", "d/M/yyyy"), ("/", "M/d/yyyy"))     # a later one wins
# Country calling codes of one and two digits; all others have three.
CALLING_CODE = "1|7|2[07]|3[0123469]|4[013456789]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
ANY_VALUE = "|".join(PATTERNS.values())
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def feistel(values: Column, radices: Column, key: str, format_name: str) -> Column:
    """Permute an array of numbers, the i-th below ``radices[i]``, under ``key``.

    The first two positions may have any radix; in each round the positions of
    one parity are shifted by digits of a keyed SHA-256 of the others.
    """
    def one_round(state: Column, r: Column) -> Column:
        moving = r % 2
        others = F.filter(state, lambda _, i: i % 2 != moving)
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(format_name), F.size(state).cast("string"),
                                    r.cast("string"), F.array_join(others.cast("array<string>"), ",")), 256)

        def shifted(stream: Column) -> Column:
            def shift(x: Column, i: Column) -> Column:
                part = F.substring(stream, (F.floor(i / 2) % 15 * 4 + 1).cast("int"), F.lit(4))
                moved = F.pmod(x + F.conv(part, 16, 10).cast("int"), F.element_at(radices, i + 1))
                return F.when(i % 2 == moving, moved).otherwise(x)
            return F.transform(state, shift)

        return _let(digest, shifted)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, one_round)


def _permute_characters(value: Column, alphabets: tuple[str, ...], key: str, format_name: str) -> Column:
    """Permute the characters of ``value`` that are in ``alphabets``, each within its own; others stay in place."""
    def alphabet_of(c: Column) -> Column:
        chosen = F.lit("")
        for a in reversed(alphabets):
            chosen = F.when(F.instr(F.lit(a), F.lower(c)) > 0, F.lit(a)).otherwise(chosen)
        return chosen

    characters = F.transform(F.split(value, ""), lambda c: F.struct(c.alias("c"), alphabet_of(c).alias("a")))

    def rebuilt(chars: Column) -> Column:
        free = F.filter(chars, lambda x: x["a"] != "")
        numbers = F.transform(free, lambda x: F.instr(x["a"], F.lower(x["c"])) - 1)
        radices = F.transform(free, lambda x: F.length(x["a"]))
        start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

        def place(permuted: Column) -> Column:
            def add(s: Column, x: Column) -> Column:
                new = F.substring(x["a"], F.get(permuted, s["next"] - 1) + 1, F.lit(1))
                new = F.when(x["c"] != F.lower(x["c"]), F.upper(new)).otherwise(new)
                return F.when(x["a"] == "", F.struct(F.concat(s["out"], x["c"]).alias("out"), s["next"].alias("next"))
                              ).otherwise(F.struct(F.concat(s["out"], new).alias("out"), (s["next"] + 1).alias("next")))
            return F.aggregate(chars, start, add, lambda s: s["out"])

        return F.when(F.size(free) == 0, value).otherwise(_let(feistel(numbers, radices, key, format_name), place))

    return _let(characters, rebuilt)


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; a valid number's is a multiple of 10."""
    places = F.split(F.reverse(digits), "")

    def add(s: Column, x: Column) -> Column:
        doubled = x["d"] * 2
        return s + F.when(x["i"] % 2 == 0, x["d"]).when(doubled > 9, doubled - 9).otherwise(doubled)

    numbered = F.transform(places, lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """First digit kept, the next ones permuted, the last one recomputed as check digit."""
    body = _permute_characters(F.substring(value, F.lit(2), F.length(value) - 2), (DIGITS,), key, "card")

    def checked(text: Column) -> Column:
        digits = F.concat(F.regexp_replace(text, r"[^0-9]", ""), F.lit("0"))
        return F.concat(text, F.pmod(-luhn_sum(digits), F.lit(10)).cast("string"))

    number = F.regexp_replace(value, r"[^0-9]", "")
    return F.when(luhn_sum(number) % 10 == 0, _let(F.concat(F.substring(value, 1, 1), body), checked)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    moved = feistel(octets, F.array(*[F.lit(256)] * 4), key, "ip")
    return F.when(F.array_max(octets) < 256, F.array_join(moved.cast("array<string>"), ".")).otherwise(value)


def _allowed(value: Column, permute, is_valid) -> Column:
    """``permute`` the value until the result is as valid as the value, which permutes the valid ones among themselves."""
    def walk(reached: Column, _: Column) -> Column:
        return F.when(is_valid(reached) == is_valid(value), reached).otherwise(permute(reached))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_WALKS)), permute(value), walk)


def _date(value: Column, key: str) -> Column:
    """Days and months are written with two digits where the value does."""
    def written(m: Column, form: str) -> Column:
        date = F.date_add(F.lit(FIRST_DAY).cast("date"), m[0] * DAY_RADICES[1] + m[1])
        return F.when(F.length(value) == 10, F.date_format(date, form.replace("M", "MM").replace("d", "dd"))
                      ).otherwise(F.date_format(date, form))

    out = value
    for mark, form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit(FIRST_DAY).cast("date"))
        low, high = DAY_RADICES[1], DAY_RADICES[0]
        moved = feistel(F.array(F.floor(day / low).cast("int"), (day % low).cast("int")),
                        F.array(F.lit(high), F.lit(low)), key, "date")
        valid = F.contains(value, F.lit(mark)) & day.between(0, low * high - 1)
        out = F.when(valid, _let(moved, lambda m: written(m, form))).otherwise(out)
    return out


def _phone(value: Column, key: str) -> Column:
    """The calling code stays; the other digits give the same pseudonym with it and without.

    A national number of ten digits stays one: its area and exchange codes start with 2 to 9.
    """
    digits = F.regexp_replace(value, r"[^0-9]", "")
    long_distance = (F.length(digits) == 11) & F.startswith(digits, F.lit("1"))
    code = F.when(F.startswith(value, F.lit("+")), F.regexp_extract(value, rf"^\+(?:{CALLING_CODE})", 0)
                  ).when(long_distance, F.lit("1")).otherwise("")
    rest = F.substring(value, F.length(code) + 1, F.length(value))

    def dialled(number: Column) -> Column:
        return F.rlike(F.regexp_replace(number, r"[^0-9]", ""), F.lit("^(?:[2-9][0-9]{2}){2}[0-9]{4}$"))

    return F.concat(code, _let(rest, lambda number: _allowed(
        number, lambda n: _permute_characters(n, (DIGITS,), key, "phone"), dialled)))


def _ssn(value: Column, key: str) -> Column:
    def issued(number: Column) -> Column:
        return ~F.rlike(number, F.lit("^(?:000|666|9)|-00-|-0000$"))

    moved = _allowed(value, lambda v: _permute_characters(v, (DIGITS,), key, "ssn"), issued)
    return F.when(issued(value), moved).otherwise(value)


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(_permute_characters(name, (DIGITS, LETTERS), key, "email"),
                    F.substring(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails its validation."""
    def is_a(kind: str) -> Column:
        return F.rlike(value, F.lit(f"^(?:{PATTERNS[kind]})$"))

    number = F.regexp_replace(value, r"[^0-9]", "")
    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(is_a("secret") & (F.length(number) < F.length(value)), _permute_characters(value, (HEX,), key, "secret"))
            .when(is_a("date"), _date(value, key))
            .when(is_a("ip"), _ip(value, key))
            .when(is_a("ssn"), _ssn(value, key))
            .when(is_a("card"), _card(value, key))
            .when(is_a("phone"), _phone(value, key))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``column`` replaced by its pseudonym.

    A text is cut at the found values; the pieces between them are joined again
    around the pseudonyms, so nothing else changes. Only texts with an ``@`` or a
    digit are searched.
    """
    text = docs[column]
    found = F.when(F.rlike(text, F.lit("[0-9@]")), F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)))
    cut = docs.select(F.struct("*").alias("row"), text.alias("text"), found.alias("found"))
    between = F.split("text", ANY_VALUE, -1)
    woven = F.zip_with(between, F.transform("found", lambda v: pseudonym(v, key)),
                       lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = F.when(F.size("found") > 0, F.array_join(woven, "")).otherwise(F.col("text"))
    return cut.select(*[(changed if c == column else F.col("row").getField(c)).alias(c) for c in docs.columns])


def secret_key(spark: SparkSession) -> str:
    """The session's key (``spark.pseudonyms.key``); the public one without it."""
    return spark.conf.get(KEY_SETTING, DEMO_KEY)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal values replaced, and whether the text changed."""
    docs = read_table(spark, sf_dir, "documents").withColumn("original", F.col("text"))
    return pseudonymise(docs, secret_key(spark)).select(
        "doc_id", "text", "lang", "source", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
