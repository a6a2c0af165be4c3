"""Format-preserving pseudonyms for personal data, with Spark SQL functions only.

E-mail addresses, IP addresses, phone, social security and payment card numbers,
dates and quoted secrets are found in the text and checked (card check digits, number
ranges, real dates). Each is then permuted within its own format by a keyed
Feistel network over its symbols: every round shifts every other symbol by an
amount that depends on the key, the round and the symbols in between. Equal
values get equal pseudonyms in all documents, different ones stay different,
and only the holder of the key can undo it.

Defined results: a null text stays null; texts without such data stay as they
are, as do numbers that fail their check; repeated rows are treated alike.
Added columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import free_name

ROUNDS = 8
# Values of more symbols than this are hashed through a digest.
DIGESTED = 64
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
PHONE = "|".join([
    r"(?<![\d(+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # Ten digits in a row are a phone number if neither area nor exchange starts with 0 or 1.
    r"(?<![\d.,+-])[2-9]\d{2}[2-9]\d{6}(?![\d.,-]?\d)",
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
])
SOCIAL_SECURITY = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\w:])(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{0,5}}::{HEX}(?::{HEX}){{0,5}})(?![\w:])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
SECRET = r"""(?<=[=: "'])(?<=(?i:token|password|passwd|secret|key)\s{0,2}[=:]\s{0,2}["']?)[A-Za-z0-9]{8,}"""
# Date formats with a pattern for each.
DATES = {
    "yyyy-MM-dd": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])",
    "yyyy/MM/dd": r"(?<![\d/])\d{4}/\d\d/\d\d(?![\d/])",
    "MM/dd/yyyy": r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])",
    "M/d/yyyy": r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])",
    "dd.MM.yyyy": r"(?<![\d.])\d\d\.\d\d\.\d{4}(?![\d.])",
}
PERSONAL = f"(?=[0-9+(])(?:{'|'.join([IPV4, *DATES.values(), SOCIAL_SECURITY, PHONE, CARD])})|{IPV6}|{SECRET}|{EMAIL}"
# Every pattern needs one of these characters, so texts without them need no closer look.
HINT = "[0-9@=:]"
# The days from 1900 to 2099, as 17 * 4297.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
# Symbols of a format: first character and number of characters. Other marks stay as they are.
SYMBOLS = {"d": ("0", 10), "l": ("a", 26), "u": ("A", 26), "h": ("a", 6)}


def feistel(values: Column, sizes: Column, key: str) -> Column:
    """Permute an array of numbers, each from 0 to below its size, under a key."""

    def turn(state: Column, i: Column, sizes: Column) -> Column:
        others = F.array_join(F.transform(state, lambda x, j: F.when((i + j) % 2 == 0, x.cast("string")).otherwise("-")), ",")
        shift = lambda j, seen: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), j.cast("string"), seen), 256), 1, 12), 16, 10)
        moved = lambda seen: F.transform(state, lambda x, j: F.when((i + j) % 2 == 0, x).otherwise((x + shift(j, seen).cast("long")) % F.get(sizes, j)))
        return F.flatten(F.transform(F.array(F.when(F.size(state) > DIGESTED, F.sha2(others, 256)).otherwise(others)), moved))

    # Arrays of one let what all symbols need be computed once, so that long values take time in proportion.
    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.flatten(F.transform(F.array(sizes), lambda known: F.aggregate(rounds, values, lambda state, i: turn(state, i, known))))


def _by_format(value: Column, form: Column, key: str) -> Column:
    """Permute the characters of value whose mark in form (as long as value) names a set of symbols."""
    marks, chars = F.split(form, ""), F.split(value, "")
    choose = lambda m, of: F.coalesce(*(F.when(m == k, F.lit(of(*v))) for k, v in SYMBOLS.items()))
    base, size = lambda m: F.coalesce(choose(m, lambda c, n: ord(c)), F.lit(0)), lambda m: F.coalesce(choose(m, lambda c, n: n), F.lit(1 << 20))
    fixed = lambda m: ~m.isin(*SYMBOLS)
    numbers = F.zip_with(chars, marks, lambda c, m: F.when(fixed(m), 0).otherwise(F.ascii(c) - base(m)).cast("long"))
    sizes = F.transform(marks, lambda m: F.when(fixed(m), F.lit(1)).otherwise(size(m)).cast("long"))
    moved = F.zip_with(feistel(numbers, sizes, key), marks, lambda x, m: F.when(~fixed(m), F.char(x + base(m))))
    return F.array_join(F.zip_with(moved, chars, lambda x, c: F.coalesce(x, c)), "")


def _marked(value: Column, lower: str = "l") -> Column:
    for pattern, mark in (("[^A-Za-z0-9]", "."), ("[a-z]", lower), ("[A-Z]", "u"), ("[0-9]", "d")):
        # Marks are letters too, so each step writes one that later steps don't match.
        value = F.regexp_replace(value, pattern, {"l": "ä", "h": "å", "u": "ü", "d": "ð", ".": "."}[mark])
    return F.translate(value, "äåüð", "lhud")


def _with_digits(value: Column, digits: Column) -> Column:
    """value with its digits replaced in order; everything between them stays."""
    between = F.split(value, r"\d", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda a, d: F.concat(a, F.coalesce(d, F.lit("")))), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check is returned as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.substring_index(value, "@", 1)
    email = F.concat(_by_format(local, _marked(local), key + "email"), F.substring(value, F.length(local) + 1, F.length(value)))
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    ip = F.array_join(feistel(octets, F.transform(octets, lambda _: F.lit(256).cast("long")), key + "ip").cast("array<string>"), ".")
    # Numbers are permuted without their separators, so one number written in several ways keeps one pseudonym.
    digits = F.regexp_replace(value, r"\D", "")
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    own = F.substring(digits, kept + 1, F.length(digits))
    phone = _with_digits(value, F.concat(F.substring(digits, F.lit(1), kept), _by_format(own, _marked(own), key + "phone")))
    social = _with_digits(value, _by_format(digits, _marked(digits), key + "social"))
    low = F.lower(value)
    ipv6 = _by_format(low, _marked(low, "h"), key + "ipv6")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    moved = _by_format(body, F.concat(F.lit("."), F.substring(_marked(body), F.lit(2), F.length(body))), key + "card")
    # The check digit follows from the others; an array of one lets `moved` be computed once.
    valid = lambda number: F.call_function("luhn_check", F.regexp_replace(number, r"\D", ""))
    ending = lambda m: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(m, d.cast("string"))), valid)
    card = _with_digits(value, F.get(F.flatten(F.transform(F.array(moved), ending)), F.lit(0)))
    result = F.when(value.contains("@"), email)
    for name, pattern in DATES.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(name)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        pair = feistel(F.array(F.floor(day / DAYS[1]), day % DAYS[1]), F.array(*(F.lit(n).cast("long") for n in DAYS)), key + "date")
        number = F.aggregate(pair, F.lit(0).cast("long"), lambda a, x: a * DAYS[1] + x)
        date = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int")), name)
        result = result.when(whole(pattern), F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), date).otherwise(value))
    result = result.when(whole(IPV4), F.when(F.forall(octets, lambda x: x < 256), ip).otherwise(value))
    result = result.when(whole(SOCIAL_SECURITY), social).when(whole(IPV6), ipv6).when(whole(PHONE), phone)
    result = result.when(whole(CARD) & valid(value), card)
    result = result.when(whole(r"\d[\d -]*\d"), value)
    secret = F.when(value.rlike("^[0-9a-f]+$"), _by_format(value, _marked(value, "h"), key + "secret")).otherwise(_by_format(value, _marked(value), key + "secret"))
    return result.otherwise(secret)


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """docs with personal data in text replaced, and n_replaced, the number of values changed."""
    names = [c for c in docs.columns if c != "n_replaced"]
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))
    # Steps have names that the table's own columns leave free.
    old, new = free_name(docs, "_found"), free_name(docs, "_new")
    docs = docs.select(*names, found.alias(old))
    docs = docs.select(*names, old, F.transform(old, lambda v: pseudonym(v, key)).alias(new))
    between = F.split("text", PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    text = F.when(F.size(old) > 0, joined).otherwise(F.col("text"))
    return docs.select(*(text.alias(c) if c == "text" else F.col(c) for c in names), F.greatest(changed, F.lit(0)).alias("n_replaced"))
