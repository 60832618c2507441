"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, social security numbers, network addresses and
dates are found, validated and replaced by a keyed permutation of their digits within the
same format: a valid card number becomes another valid card number, a date another date of
the same century. The permutation is a Feistel network over mixed radices, so equal values
get equal pseudonyms in every document, different values different ones, and the holder of
the key can undo it. E-mail names and secrets get a keyed digest of the same alphabet.

Everything is column expressions. A null text stays null, an empty one empty; text outside
the matches is returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}+[A-Za-z]{2,24}"
SECRET = r"(?<!\w)(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_\-+/.=~]{7,}[A-Za-z0-9_\-=]"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Card numbers in their usual groups or in one run; other numbers may follow. A last group of
#: three is either a security code or the end of a number of 19 digits.
FOURS = r"\d{4}(?:[ -]\d{4}){3}"
CARD = rf"(?=[3-6]|2[2-7])(?:{FOURS}(?:[ -]\d{{3}})?(?!\d)|{FOURS}(?!\d)|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}(?!\d)|\d{{13,19}}(?!\d))"
NUMBER = (rf"(?<![\d.,]){CARD}|(?<![\d.,-])(?:\d{{13,19}}(?!\d)|"
          rf"\d(?:(?:[ -](?!{CARD}))?\d){{12,18}}(?!\d|[ -](?!{CARD})\d))")
KINDS = (("email", EMAIL), ("secret", SECRET), ("address", ADDRESS), ("date", DATE),
         ("social", SOCIAL), ("phone", PHONE), ("number", NUMBER))
ANY = "|".join(pattern for _, pattern in KINDS)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permute(value: Column, high: Column, low: Column, key: str, tweak: str) -> Column:
    """Keyed permutation of ``0 .. high * low - 1``: an even number of Feistel rounds that
    add a digest of one half to the other, modulo that half's radix."""
    def turn(state: Column, i: Column) -> Column:
        def moved(half: str, other: str, radix: Column) -> Column:
            drawn = F.conv(F.substring(_digest(key, F.lit(tweak), i, state[other]), 1, 15), 16, 10).cast("long")
            return (state[half] + drawn % radix) % radix
        even = i % 2 == 0
        return F.struct(F.when(even, moved("h", "l", high)).otherwise(state["h"]).alias("h"),
                        F.when(even, state["l"]).otherwise(moved("l", "h", low)).alias("l"))

    start = F.struct(F.floor(value / low).cast("long").alias("h"), (value % low).cast("long").alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: s["h"] * low + s["l"])


def _permute_digits(digits: Column, size: Column, key: str, tweak: str) -> Column:
    """A digit string of known size permuted among all strings of that size."""
    low = F.pow(F.lit(10.0), F.floor(size / 2)).cast("long")
    high = F.pow(F.lit(10.0), size - F.floor(size / 2)).cast("long")
    return F.lpad(permute(digits.try_cast("long"), high, low, key, tweak).cast("string"), size, F.lit("0"))


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order by ``digits``; separators stay."""
    def at(i: Column) -> Column:
        char = F.substring(found, i, F.lit(1))
        nth = F.regexp_count(F.substring(found, F.lit(1), i), F.lit("[0-9]"))
        return F.when(char.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), at), "")


def _email(found: Column, key: str) -> Column:
    name, domain = F.substring_index(found, "@", 1), F.lower(F.substring_index(found, "@", -1))
    return F.concat(F.lit("u"), F.substring(_digest(key, F.lit("name"), F.lower(name), domain), 1, 10), F.lit("@d"),
                    F.substring(_digest(key, F.lit("domain"), domain), 1, 8), F.lit("."),
                    F.substring_index(domain, ".", -1))


def _secret(found: Column, key: str) -> Column:
    label = F.regexp_extract(found, r"^\w+\s*[=:]\s*[\"']?", 0)
    value = F.substring(found, F.length(label) + 1, F.length(found))
    return F.concat(label, F.substring(F.repeat(_digest(key, F.lit("secret"), value), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value)))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.try_cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    moved = permute(value, F.lit(65536), F.lit(65536), key, "address")
    dotted = F.concat_ws(".", *(F.shiftright(moved, n).bitwiseAND(255).cast("string") for n in (24, 16, 8, 0)))
    return F.when(F.forall(parts, lambda x: x < 256), dotted).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Dates move within their century; ``dd/MM`` is tried before ``MM/dd``."""
    moved = []
    for form in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"):
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        century = (F.floor(F.year(day) / 100) * 100).cast("int")
        first = F.make_date(century, F.lit(1), F.lit(1))
        long_one = century % 400 == 0  # 36,525 = 75 * 487 days, otherwise 36,524 = 92 * 397
        offset = permute(F.datediff(day, first).cast("long"), F.when(long_one, 75).otherwise(92),
                         F.when(long_one, 487).otherwise(397), key, "date")
        moved.append(F.when(day.isNotNull(), F.date_format(F.date_add(first, offset.cast("int")), form)))
    return F.coalesce(*moved, found)


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _number(found: Column, digits: Column, key: str) -> Column:
    """Numbers with a right check digit keep their first digit and stay valid."""
    size = F.length(digits)
    middle = _permute_digits(F.substring(digits, F.lit(2), size - 2), size - 2, key, "number")
    body = F.concat(F.substring(digits, 1, 1), middle)
    valid = F.transform(F.array(body), lambda b: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(b, c.cast("string"))), _luhn))
    return F.when(_luhn(digits), F.get(F.transform(F.flatten(valid), lambda new: _refill(found, new)), F.lit(0))
                  ).otherwise(found)


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of :data:`ANY`; values that fail validation stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    ending = F.concat(F.substring(digits, F.lit(1), size - 7),
                      _permute_digits(F.substring(digits, size - 6, F.lit(7)), F.lit(7), key, "phone"))
    before_code = found.rlike(rf"^{FOURS}[ -]\d{{3}}$") & _luhn(F.substring(digits, 1, 16))
    card = F.when(before_code, F.substring(found, 1, 19)).otherwise(found)
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(r"^[A-Za-z_]"), _secret(found, key))
            .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.rlike(f"^(?:{SOCIAL})$"),
                  _refill(found, _permute_digits(digits, F.lit(9), key, "social")))
            .when(found.rlike(f"^(?:{PHONE})$"), _refill(found, ending))
            .otherwise(F.concat(_number(card, F.regexp_replace(card, "[^0-9]", ""), key),
                                F.substring(found, F.length(card) + 1, F.length(found)))))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``column`` replaced, and ``n_private``, the values replaced.

    Each text is cut at its matches, the matches are replaced, and the pieces joined again.
    """
    found = docs.withColumn("private_found", F.regexp_extract_all(F.col(column), F.lit(ANY), F.lit(0)))
    replaced = found.withColumn("private_new", F.when(
        F.size("private_found") > 0, F.transform("private_found", lambda m: pseudonym(m, key))))
    pieces = F.zip_with(F.split(F.col(column), ANY, -1), F.col("private_new"),
                        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = F.filter(F.arrays_zip("private_found", "private_new"),
                       lambda x: x["private_found"] != x["private_new"])
    return (replaced
            .withColumn(column, F.when(F.col("private_new").isNull(), F.col(column)).otherwise(F.array_join(pieces, "")))
            .withColumn("n_private", F.when(F.col("private_new").isNull(), 0).otherwise(F.size(changed)))
            .drop("private_found", "private_new"))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    return pseudonymise(read(spark, data_dir, "documents"), key).select("doc_id", "text", "n_private")
