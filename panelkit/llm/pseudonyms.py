"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

A value is validated, then permuted with a key among all values of its format by a Feistel network: card numbers
stay valid card numbers, dates stay dates. Equal values get equal pseudonyms in every document, different ones
different ones, and the key's owner can reverse them. It is all built-in column expressions.

What counts: card numbers of 13 to 19 digits with a right check digit, phone numbers of ten digits with or
without a country code, IPv4 addresses, and dates from 1900 to 2099. The names of e-mail addresses, which have
no fixed format, become keyed hashes. All else stays as it is, other numbers too; null stays null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{13,19}"
DATE = r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}"
#: None of these begins or ends within a word or a longer number. A look at the first character spares most words.
PERSONAL = rf"(?<![\w.%+-])(?:(?=[\d+(])(?:{DATE}|{PHONE}|{ADDRESS}|{CARD})|{EMAIL})(?![\w@]|[.-]\d)"
#: Days from 1900 to 2099, as the product of the two halves that the network permutes.
DAYS = (17, 4297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value reckoned once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (a, b) with a < sizes[0] and b < sizes[1], from (left, right)."""

    def turn(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), sizes[0], sizes[1], i, state["b"]), 256)
        draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1])
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(draw, size), size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits, permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), n - half).cast("long")
    permuted = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, n), sizes, key, kind)
    return _once(permuted, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), n - half, "0")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_format(value: Column, digits: Column) -> Column:
    """The digits in the places of the value's own."""

    def filled(digits: Column) -> Column:
        place = lambda i: F.length(_digits(value.substr(F.lit(1), i)))
        letter = lambda i: F.when(value.substr(i, F.lit(1)).rlike(r"\d"), digits.substr(place(i), F.lit(1))).otherwise(value.substr(i, F.lit(1)))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), letter), "")

    return _once(digits, filled)


def _check_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum; from the right, every second digit counts double, from the one at ``doubled`` on."""
    def add(total: Column, i: Column) -> Column:
        digit = F.reverse(digits).substr(i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 != doubled, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permuted_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    checked = _once(body, lambda b: F.concat(b, F.pmod(-_check_sum(b, 0), F.lit(10)).cast("string")))
    changed = _in_format(value, checked)
    return F.when(_check_sum(digits, 1) % 10 == 0, changed).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = digits.substr(F.lit(1), F.length(digits) - 10)
    return _in_format(value, F.concat(country, _permuted_digits(F.right(digits, F.lit(10)), key, "phone")))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    sizes = F.lit(65536).cast("long"), F.lit(65536).cast("long")
    permuted = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], sizes, key, "address")
    halves = lambda x: (F.floor(x / 256).cast("string"), (x % 256).cast("string"))
    changed = _once(permuted, lambda p: F.concat_ws(".", *halves(p["a"]), *halves(p["b"])))
    return F.when(F.array_max(part) < 256, changed).otherwise(value)


def _date(value: Column, key: str) -> Column:
    first = F.lit("1900-01-01").cast("date")

    def other_day(day: Column) -> Column:
        permuted = feistel(F.floor(day / DAYS[1]), day % DAYS[1], tuple(F.lit(d).cast("long") for d in DAYS), key, "date")
        return _once(permuted, lambda p: (p["a"] * DAYS[1] + p["b"]).cast("int"))

    def past_twelfth(day: Column) -> Column:
        """Permuted on until the day of the month is past the 12th; each turn has three chances in five."""
        is_past = lambda d: F.dayofmonth(F.date_add(first, d)) > 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(99)), other_day(day), lambda d, _: F.when(is_past(d), d).otherwise(other_day(d)))

    def permuted(pattern: str, change: Callable[[Column], Column] = other_day) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first)
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(F.date_add(first, change(day)), pattern))

    # Of dates with slashes, those that can't have the day first have the month first. They are permuted among
    # themselves, so that no pseudonym stands for dates of both kinds.
    slashes = F.coalesce(permuted("dd/MM/yyyy"), permuted("MM/dd/yyyy", past_twelfth))
    return F.coalesce(F.when(value.contains("-"), permuted("yyyy-MM-dd")), F.when(value.contains("/"), slashes), value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches; itself if it doesn't validate."""
    kinds = ((EMAIL, _email), (DATE, _date), (ADDRESS, _address), (PHONE, _phone), (CARD, _card))
    out = F.when(F.lit(False), value)
    for pattern, change in kinds:
        out = out.when(value.rlike(rf"\A(?:{pattern})\z"), change(value, key))
    return out.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and how many in the column ``count`` (null for a null text)."""
    found = docs.drop(count).withColumn("_found", F.regexp_extract_all(text, F.lit(PERSONAL), 0))
    changed = found.withColumn("_changed", F.transform("_found", lambda v: pseudonym(v, key)))
    pieces = F.zip_with(F.split(F.col(text), PERSONAL, -1), F.array_append("_changed", F.lit("")), lambda a, b: F.concat(a, b))
    differ = F.size(F.filter(F.zip_with("_found", "_changed", lambda a, b: a != b), lambda x: x))
    out = changed.withColumn(text, F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
    return out.withColumn(count, F.when(F.col("_found").isNotNull(), differ)).drop("_found", "_changed")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "panelkit") -> DataFrame:
    """All documents with pseudonyms in place of personal data. Give a secret key of your own for real data."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
