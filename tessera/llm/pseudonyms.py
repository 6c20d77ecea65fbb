"""Format-preserving pseudonyms for personal data in text, with built-in column functions only.

Payment card numbers, telephone numbers, social security numbers, IPv4 addresses
and calendar dates are validated and then permuted within their own format by a
keyed Feistel network: digits stay digits, separators stay in place, card numbers
keep a valid check digit, dates stay dates.  A permutation sends equal values to
equal pseudonyms and different values to different ones, so records stay linked
across documents, and nobody without the key can turn a pseudonym back.  Names in
e-mail addresses, passwords, access keys and long hexadecimal secrets have no fixed
size to permute; they are replaced by keyed digests of the same length.

Values that fail validation (a wrong check digit, an octet above 255, a 30th of
February) are no personal data and stay as they are, as does all other text.
NULL stays NULL.
"""

from __future__ import annotations

from functools import cache
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_names
from tessera.sources.tables import read_table

ROUNDS = 8
# Dates are permuted among so many consecutive days (about 200 years) counted from 1900-01-01.
DATE_SPAN = (270, 271)
KEY_SETTING = "spark.tessera.pseudonym.key"
# Letters of a new e-mail name, 16 different ones: names of this length do not meet by chance.
SHORTEST_NAME = 16
# A number is permuted again until it is valid.  One in nine is not, so as many tries never all fail.
TRIES = 24
INVALID_SSN = r"^(?:000|666|9)|^...00|0000$"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
# A cloud access key keeps its four letters in front, an assigned password its label.  Both patterns test their
# first letter before what stands in front of it, so most places in a text cost one comparison.
ACCESS_KEY = r"A(?<![0-9A-Za-z]A)[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])"
PASSWORD = r"[Pp](?<![0-9A-Za-z][Pp])(?i:assword|asswd|wd)=[0-9A-Za-z+/_-]{6,}+"
IP = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
# Day or month first, with one kind of separator; 1.2.2000.4 and 3/1/2/2000 are no dates, a range holds two.
DAY_OR_MONTH_FIRST = "|".join(
    rf"\d{{1,2}}(?<!\d\d\d|\d{s}\d{{1,2}}){s}\d{{1,2}}{s}\d{{4}}(?!\d|{s}\d)" for s in (r"\.", "/", "-"))
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
# After a plus sign digits may be grouped in any way: ten after country code 1, up to 15 in all after others.
_GAP = r"(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?"
INTERNATIONAL = rf"\+(?<![\w+]\+)(?:1(?:{_GAP}\d){{10}}|[1-9](?:{_GAP}\d){{7,14}})(?!\d)"
PHONE = r"(?:(?<![\w.-])1[ .-](?:\(\d{3}\)|\d{3})|\(\d{2,4}\)|(?<![\w.-])\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d\D?\d\D?\d)"
# None of the first patterns begins inside a word, and all others begin with a digit, a plus sign or a parenthesis.
# Said once for each group, this rules out most places in a text before any pattern is tried there.
WORDS = "|".join((EMAIL, SECRET, ACCESS_KEY, PASSWORD))
NUMBERS = "|".join((IP, DATE, DAY_OR_MONTH_FIRST, SSN, CARD, INTERNATIONAL, PHONE))
ANY = rf"(?<![0-9A-Za-z])(?:{WORDS})|(?=[\d+(])(?:{NUMBERS})"


def _draw(key: str | Column, kind: Column, step: Column, value: Column) -> Column:
    """A keyed pseudo-random number of 60 bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, step.cast("string"), value.cast("string"), F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(key: str | Column, kind: Column, left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Permute the pairs (left, right) of numbers below n_left and n_right; returns a struct with l and r."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(state, i):
        size = F.when(i % 2 == 0, n_left).otherwise(n_right).cast("long")
        return F.struct(state["r"].alias("l"),
                        F.pmod(state["l"] + F.pmod(_draw(key, kind, i, state["r"]), size), size).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(key: str | Column, kind: str, digits: Column) -> Column:
    """Permute a string of 2 to 18 digits among the strings of its length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    state = F.array(feistel(key, F.concat(F.lit(kind), F.length(digits).cast("string")), F.substring(digits, F.lit(1), half),
                            F.substring(digits, half + 1, rest), power(half), power(rest)))
    return F.element_at(F.transform(state, lambda s: F.concat(
        F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0"))), 1)


def permute_ssn(key: str | Column, digits: Column) -> Column:
    """Permute the digits of valid social security numbers among each other."""
    again = lambda d, i: F.when((i > 0) & ~d.rlike(INVALID_SSN), d).otherwise(permute_digits(key, "ssn", d))
    return F.aggregate(F.sequence(F.lit(0), F.lit(TRIES)), digits, again)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``."""
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    character = lambda i: F.substring(value, i, F.lit(1))
    return F.element_at(F.transform(F.array(digits), lambda new: F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
            character(i).rlike(r"\d"), F.substring(new, place(i), F.lit(1))).otherwise(character(i))), "")), 1)


def _luhn_sum(digits: Column, doubled_from_end: int) -> Column:
    """Sum of the digits with every second one doubled, the first doubled one counted from the end."""
    n = F.length(digits)
    one = lambda i: F.substring(digits, n - i, F.lit(1)).cast("int") * F.when(
        i % 2 == doubled_from_end, F.lit(2)).otherwise(F.lit(1))
    return F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), lambda i: one(i) - F.when(one(i) > 9, 9).otherwise(0)),
                       F.lit(0), lambda a, b: a + b)


def _days(date: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Days from 1900-01-01 to a written date; NULL if there is no such date."""
    return F.datediff(F.try_to_date(date, pattern), F.lit("1900-01-01").cast("date"))


def _date(day: Column) -> Column:
    return F.date_add(F.lit("1900-01-01").cast("date"), day)


def _permute_day(key: str | Column, day: Column) -> Column:
    a, b = DATE_SPAN
    span = F.floor(day / (a * b)).cast("int")
    within = day - span * (a * b)
    moved = feistel(key, F.concat(F.lit("date"), span.cast("string")), F.floor(within / b), within % b, F.lit(a), F.lit(b))
    return (span * (a * b) + moved["l"] * b + moved["r"]).cast("int")


def _day_or_month_first(value: Column, key: str | Column) -> Column:
    """The pseudonym of a date that ends with its year; NULL if there is no such date.

    With slashes the month is read first, with dots and hyphens the day; where that
    gives no date, the other way round.  Dates read the other way have a day after
    the twelfth.  They are permuted until they have one again, so that they are
    read the same way and never meet the pseudonym of another date.
    """
    parts = F.split(value, "[./-]")
    written = F.concat_ws("-", parts)
    slashes = F.contains(value, F.lit("/"))
    month_first, day_first = _days(written, "M-d-yyyy"), _days(written, "d-M-yyyy")
    usual = F.when(slashes, month_first).otherwise(day_first)
    start = F.struct(F.coalesce(usual, month_first, day_first).alias("day"), usual.isNull().alias("other"))

    def moved(s: Column) -> Column:
        walk = lambda day, i: F.when(day.isNull() | (i > 0) & (~s["other"] | (F.dayofmonth(_date(day)) > 12)), day).otherwise(
            _permute_day(key, day))
        return F.struct(_date(F.aggregate(F.sequence(F.lit(0), F.lit(63)), s["day"], walk)).alias("date"),
                        (slashes != s["other"]).alias("month_first"))

    def write(s: Column) -> Column:
        form = lambda month, day: F.when(s["month_first"], F.date_format(s["date"], f"{month}-{day}-yyyy")).otherwise(
            F.date_format(s["date"], f"{day}-{month}-yyyy"))
        padded = (F.length(parts[0]) == 2) & (F.length(parts[1]) == 2)
        return F.replace(F.when(padded, form("MM", "dd")).otherwise(form("M", "d")), F.lit("-"),
                         F.substring(value, F.length(parts[0]) + 1, F.lit(1)))

    return F.element_at(F.transform(F.transform(F.array(start), moved), write), 1)


def pseudonym(value: Column, key: str | Column) -> Column:
    """The pseudonym of one value found by the patterns above, or the value itself if it is not valid."""
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = permute_digits(key, "card", body)
    card = F.element_at(F.transform(F.array(new_body), lambda b: F.concat(
        b, F.pmod(10 - F.pmod(_luhn_sum(b, 0), F.lit(10)), F.lit(10)).cast("string"))), 1)

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    halves = feistel(key, F.lit("ip"), octets[0] * 256 + octets[1], octets[2] * 256 + octets[3],
                     F.lit(65536), F.lit(65536))
    ip = F.element_at(F.transform(F.array(halves), lambda s: F.concat_ws(
        ".", *[(F.shiftright(s[half], shift) % 256).cast("string") for half in ("l", "r") for shift in (8, 0)])), 1)

    date = F.date_format(_date(_permute_day(key, _days(value))), "yyyy-MM-dd")

    local = F.substring_index(value, "@", 1)
    digest = lambda kind, v: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(v), F.lit(key)), 256)
    letters = F.substring(F.translate(digest("mail", value), "0123456789", "ghijklmnop"), F.lit(1), F.least(
        F.greatest(F.length(local), F.lit(SHORTEST_NAME)), F.lit(64)))
    email = F.concat(letters, F.lit("@"), F.substring_index(value, "@", -1))

    # Sixteen letters and digits 2 to 7, as access keys have them.
    access_key = F.concat(F.substring(value, 1, 4), F.upper(F.translate(
        F.substring(digest("access key", value), 1, 16), "0189", "ghjk")))
    word = F.substring_index(value, "=", -1)
    hidden = digest("password", F.hex(word))  # passwords that differ in case are different
    password = F.concat(F.substring_index(value, "=", 1), F.lit("="), F.rpad(hidden, F.length(word), hidden))

    # A telephone number keeps its country code; without a plus sign, the last ten digits or all if fewer are permuted.
    country = F.length(_digits(F.regexp_extract(value, COUNTRY_CODE, 0)))
    tail = F.when(country > 0, F.length(digits) - country).otherwise(F.least(F.length(digits), F.lit(10)))
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - tail),
                     permute_digits(key, "phone", F.substring(digits, F.length(digits) - tail + 1, tail)))
    valid_ssn = ~digits.rlike(INVALID_SSN)
    matches = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), email)
            .when(F.contains(value, F.lit("=")), password)
            .when(matches(ACCESS_KEY), access_key)
            .when(matches(SECRET) & value.rlike("[A-Fa-f]"), F.substring(digest("secret", value), F.lit(1), F.length(value)))
            .when(matches(IP), F.when(F.forall(octets, lambda o: o <= 255), ip).otherwise(value))
            .when(matches(DATE), F.coalesce(date, value))
            .when(matches(DAY_OR_MONTH_FIRST), F.coalesce(_day_or_month_first(value, key), value))
            .when(matches(SSN), F.when(valid_ssn, _with_digits(value, permute_ssn(key, digits))).otherwise(value))
            .when(F.length(digits).between(13, 19) & ~value.rlike(r"[+(]"), F.when(
                _luhn_sum(digits, 1) % 10 == 0, _with_digits(value, card)).otherwise(value))
            .when(F.length(digits).between(8, 15), _with_digits(value, phone))
            .otherwise(value))


def pseudonymise_text(text: Column, key: str | Column) -> Column:
    """``text`` with each personal value replaced by its pseudonym."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    new = F.concat(F.transform(found, lambda v: pseudonym(v, key)), F.array(F.lit("")))
    return F.when(text.rlike(ANY), F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``column`` replaced.

    The key comes from a table of one row.  A literal would show in ``explain()``
    and in event logs.
    """
    secret, = free_names(docs, "secret")
    keyed = docs.withColumn(secret, docs.sparkSession.createDataFrame([(key,)], "secret string").scalar())
    return keyed.withColumn(column, pseudonymise_text(F.col(column).cast("string"), F.col(secret))).drop(secret)


@cache
def _own_key() -> str:
    return token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session's settings; without it, a random one that this program keeps to itself.

    Pseudonyms made with a random key are linked within one run of the program
    and never with those of another.
    """
    return spark.conf.get(KEY_SETTING, None) or _own_key()


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and whether anything was."""
    docs = read_table(spark, tables_dir, "documents")
    before, = free_names(docs, "before")
    new = pseudonymise(docs.withColumn(before, F.col("text")), pseudonym_key(spark))
    return new.withColumn("changed", ~F.col("text").eqNullSafe(F.col(before))).drop(before)
