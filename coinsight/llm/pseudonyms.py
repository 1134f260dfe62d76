"""Format-preserving pseudonyms for personal data in texts, in SQL expressions only.

Each value is permuted by a keyed Feistel network within its own format: digits
stay digits, letters stay letters of their case, separators stay.  Equal values get
equal pseudonyms in every document, and different values stay different.

* Payment card numbers must pass the Luhn check; their pseudonyms pass it as well.
* IPv4 addresses stay valid addresses.
* Dates must exist in the calendar and become other dates of the years 1800 to 2199.
* Phone and social-security numbers keep their layout and country code.
* E-mail addresses keep their domain; quoted secrets keep their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

SECRET = r"(?i:\b(?:token|secret|password|api[_-]?key))\s{0,3}[=:]\s{0,3}\"[^\"\s]{8,200}\""
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
PHONE = r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
SOCIAL = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\p{L}\p{N}-])(?:1[89]|2[01])\d{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
ADDRESS = r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
# Usual card layouts; a number beside one, such as its expiry date or security code, is not taken for a part of it.
USUAL = r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}|\d{13,19})(?![\p{L}\p{N}])"
# Up to four more digits may belong to a longer number, which the Luhn check decides.
MORE = rf"(?:[ -](?!{USUAL})\d{{1,4}}(?![\p{{L}}\p{{N}}_%+@]|[.-][\p{{L}}\p{{N}}]))?"
CARD = rf"(?<![\p{{L}}\p{{N}}])(?:{USUAL}{MORE}|\d(?:(?:[ -](?!{USUAL}))?\d){{12,18}}(?![\p{{L}}\p{{N}}]))"
PATTERN = "|".join([SECRET, EMAIL, PHONE, SOCIAL, DATE, ADDRESS, CARD])

# Letters beyond ASCII move within these runs of code points, given by first letter and size:
# Latin with accents, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul.
LETTERS = [
    (0xC0, 23), (0xD8, 7), (0xDF, 24), (0xF8, 8), (0x100, 128), (0x391, 17), (0x3A3, 7), (0x3B1, 25), (0x410, 32), (0x430, 32), (0x450, 16),
    (0x5D0, 27), (0x621, 26), (0x641, 10), (0x3041, 86), (0x30A1, 90), (0x4E00, 20992), (0xAC00, 11172),
]

FIRST_DAY, DAYS_A, DAYS_B = "1800-01-01", 189, 773  # 189 * 773 days are the 400 years of a calendar cycle


def _digest(key: str, step: Column, text: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), text), 256)


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, F.pmod(i, F.lit(32)).cast("int") * 2 + 1, 2), 16, 10).cast("int")


def _shift(text: Column, digest: Column) -> Column:
    """Move every digit and letter within its own class; letters of rare scripts within 16 code points."""

    def moved(c: Column, i: Column) -> Column:
        code, by = F.ascii(c), _byte(digest, i)
        ring = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
        written = lambda number: F.decode(F.unhex(F.lpad(F.hex(number), 4, "0")), "UTF-16BE")
        other = F.when(~c.rlike(r"^\p{L}$") | (code > 0xFFFF), c)
        for first, size in LETTERS:
            other = other.when(code.between(first, first + size - 1), written(F.pmod(code - first + by, F.lit(size)) + first))
        other = other.otherwise(written(code - F.pmod(code, F.lit(16)) + F.pmod(code + by, F.lit(16))))
        moved = F.when(c.rlike("^[0-9]$"), ring(48, 10)).when(c.rlike("^[a-z]$"), ring(97, 26)).when(c.rlike("^[A-Z]$"), ring(65, 26))
        return moved.when(code < 128, c).otherwise(other)

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(value: Column, key: str) -> Column:
    """Alternating Feistel network over the two halves of a text."""
    cut = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), cut).alias("a"), F.substring(value, cut + 1, F.length(value)).alias("b"))

    def step(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"), _shift(s["a"], _digest(key, i, s["b"])).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, size_a: int, size_b: int, key: str) -> Column:
    """Feistel permutation of the numbers below ``size_a * size_b``."""
    start = F.struct(F.floor(value / size_b).cast("bigint").alias("a"), F.pmod(value, F.lit(size_b)).cast("bigint").alias("b"))

    def mixed(step: Column, other: Column) -> Column:
        return F.conv(F.substring(_digest(key, step, other.cast("string")), 1, 12), 16, 10).cast("bigint")

    def step(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + mixed(i * 2, s["b"]), F.lit(size_a))
        return F.transform(F.array(a), lambda a: F.struct(a.alias("a"), F.pmod(s["b"] + mixed(i * 2 + 1, a), F.lit(size_b)).alias("b")))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step, lambda s: s["a"] * size_b + s["b"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number whose check digit stands last."""

    def add(total: Column, c: Column) -> Column:
        twice = c.cast("int") * 2
        return F.struct(
            (total["sum"] + F.when(total["odd"], twice - F.when(twice > 9, 9).otherwise(0)).otherwise(c.cast("int"))).alias("sum"),
            (~total["odd"]).alias("odd"),
        )

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("odd"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda t: t["sum"])


def _layout(digits: Column, value: Column) -> Column:
    """Put digits back between the separators of ``value``."""
    places = F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))))
    return F.array_join(F.zip_with(F.split(value, ""), places, lambda c, p: F.when(p.isNull(), c).otherwise(F.substring(digits, p, F.lit(1)))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """Replace the card number in ``value``: its first usual layout, all of it or its last one, whichever is valid."""
    numbers = F.array(F.regexp_extract(value, f"^{USUAL}", 0), value, F.regexp_extract(value, rf"(?<!\d){USUAL}$", 0))
    valid = F.filter(numbers, lambda n: F.length(_digits(n)).between(13, 19) & (F.pmod(_luhn_sum(_digits(n)), F.lit(10)) == 0))

    def replaced(number: Column) -> Column:
        at = F.position(number, value)
        return F.concat(F.substring(value, F.lit(1), at - 1), _card_number(number, key), F.substring(value, at + F.length(number), F.length(value)))

    return F.coalesce(F.get(F.transform(F.slice(valid, 1, 1), replaced), F.lit(0)), value)


def _card_number(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    new = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    return _layout(new, value)


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, "[.]"), F.lit(0).cast("bigint"), lambda total, part: total * 256 + part.cast("bigint"))
    return F.transform(
        F.array(permute_number(number, 65536, 65536, key)),
        lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)]),
    )[0]


def _date(value: Column, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    first = F.lit(FIRST_DAY).cast("date")
    new = F.date_add(first, permute_number(F.datediff(day, first), DAYS_A, DAYS_B, key).cast("int"))
    return F.when(day.isNull(), value).otherwise(F.date_format(new, "yyyy-MM-dd"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERN`` found; invalid numbers and dates stay."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    at = F.instr(value, "@")
    quote = F.instr(value, '"')
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))
    tail = lambda kept: F.concat(F.substring(value, F.lit(1), kept), permute_text(F.substring(value, kept + 1, F.length(value)), key))
    return (
        F.when(quote > 0, tail(quote))
        .when(at > 0, F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(PHONE) | whole(SOCIAL), tail(country))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``; all other columns and texts stay as they are.

    Adds ``n_private``, the number of values replaced.  A null text stays null with 0 values.
    Existing columns of that name are replaced.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(PATTERN), F.lit(0))
    rest = [c for c in docs.columns if c not in ("text", "n_private")]
    pairs = docs.select(*rest, "text", found.alias("_found"))
    new = F.transform(F.col("_found"), lambda v: pseudonym(v, key))
    pairs = pairs.withColumn("_new", F.when(F.size("_found") > 0, new))
    joined = F.array_join(F.zip_with(F.split(F.col("text"), PATTERN, -1), F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col("_found").alias("a"), F.col("_new").alias("b")), lambda p: p["a"] != p["b"]))
    columns = [F.when(F.size("_found") > 0, joined).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_private"]
    return pairs.select(*columns, F.when(F.size("_found") > 0, changed).otherwise(0).alias("n_private"))
