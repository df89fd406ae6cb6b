"""Replace personal numbers and dates in text by keyed pseudonyms of the same format.

Card numbers (checked by their check digit), phone and social security
numbers, IP addresses and dates are permuted by a Feistel network over all
values of their format. The permutation depends on a secret key alone, so
equal values get equal pseudonyms in every document, and different values
different ones. A phone number has one pseudonym however it is written. Card and
social security numbers stay valid and a date stays a date, written as before; a numeric date that can be read both ways has its day first. E-mail
addresses have no fixed format; their local part becomes a keyed hash. All
steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
NAME = "(?i:" + "|".join(f"{name[:3]}(?:{name[3:]})?" if name != "September" else "Sept?(?:ember)?" for name in MONTHS) + r")\.?"
NTH = rf"{DAY}(?:st|nd|rd|th)?"
ISO_DATE = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
DATE = "|".join([*(rf"{YEAR}{s}{MONTH}{s}{DAY}|(?:{DAY}{s}{MONTH}|{MONTH}{s}{DAY}){s}{YEAR}" for s in ("-", "/", r"\.")),
                 rf"{NTH}\.?[ -](?:of )?{NAME},?[ -]{YEAR}", rf"{NAME}[ -]{NTH},?[ -]{YEAR}"])
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
SOCIAL_DIGITS = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
EXTENSION = r" ?(?:[xX]|[eE]xt\.?) ?\d{1,6}"
#: International numbers, ten digits in groups of 3, 3 and 4 with or without a 1 before them, and numbers with a trunk 0.
PHONE = (r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
         r"|(?:1 )?[2-9]\d\d \d{3}[ -]\d{4}(?! \d)|1?[2-9]\d{9}|\(?0\d{2,4}\)?[ -]\d{3,4}[ -]?\d{3,4}(?! \d))" rf"(?:{EXTENSION})?")
#: Groups of four, perhaps with other numbers of four or three digits beside the card number; ``card_parts`` parts them.
FOURS = r"\d{4}(?:[ -]\d{4}){3,}(?:[ -]\d{3})?"
GROUPED = r"\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}"
#: Digits in other groups are a card number only if none of the usual groupings begins among them.
CARD = rf"{FOURS}|{GROUPED}|(?!(?:\d+[ -]){{1,6}}?(?:\d{{4}}(?:[ -]\d{{4}}){{3}}|{GROUPED})(?!\d))\d(?:[ -]?\d){{12,18}}"
FOUND = rf"{EMAIL}|(?<![\w.+-])(?:{ISO_DATE}(?=T\d\d)|(?:{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD})(?![\w-]|\.\d))"
#: Dates from 1900-01-01 on, as many as two factors allow; the one day left over, 2099-12-31, stays as it is.
FIRST_DAY, DAYS = "1900-01-01", (184, 397)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, lefts: Column, rights: Column, secret: str) -> Column:
    """Permute the pairs (left < lefts, right < rights): each round shifts one half by a keyed hash of the other."""
    def shift(value: Column, size: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), lefts, rights, turn, other), 256)
        return F.pmod(value + F.conv(F.substr(digest, F.lit(1), F.lit(13)), 16, 10).cast("bigint"), size)

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.when(turn % 2 == 1, F.struct(
        shift(s["left"], lefts, s["right"], turn).alias("left"), s["right"].alias("right"))).otherwise(F.struct(
            s["left"].alias("left"), shift(s["right"], rights, s["left"], turn).alias("right"))))


def permute_digits(digits: Column, secret: str) -> Column:
    """Another digit string of the same length, 2 to 30."""
    size = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    def halves(value: Column) -> Column:
        a = F.floor(F.length(value) / 2).cast("int")
        b = F.length(value) - a
        return bind(feistel(F.left(value, a), F.right(value, b), size(a), size(b), secret), lambda s: F.concat(
            F.lpad(s["left"].cast("string"), a, "0"), F.lpad(s["right"].cast("string"), b, "0")))
    return bind(digits, halves)


def permute_valid(digits: Column, secret: str, rule: str) -> Column:
    """Another digit string of the same length that fits the pattern ``rule`` if ``digits`` does.

    The permutation is repeated until it does, which keeps it one to one. Fewer
    than a third of all strings are ever passed over, so 40 times suffice.
    """
    return bind(digits, lambda old: F.aggregate(F.sequence(F.lit(1), F.lit(40)), permute_digits(old, secret), lambda new, _: F.when(
        new.rlike(rule) == old.rlike(rule), new).otherwise(permute_digits(new, secret))))


def phone_pseudonym(value: Column, secret: str) -> Column:
    """Permute the digits that a number has in every way to write it.

    Country code, trunk 0 and extension stay, so a number keeps one pseudonym with
    and without them. The area code does not begin with 0 or 1.
    """
    number = F.regexp_replace(value, rf"{EXTENSION}$", "")
    def put(digits: Column) -> Column:
        before = F.when(value.startswith("+"), F.regexp_extract(digits, rf"^(?:{COUNTRY})0?", 0)).otherwise(F.regexp_extract(digits, r"^(?:1(?=\d{10}$)|0)", 0))
        new = bind(before, lambda kept: F.concat(kept, permute_valid(F.substr(digits, F.length(kept) + 1), secret, "^[2-9]")))
        return put_digits(number, new)
    return F.concat(bind(F.regexp_replace(number, r"\D", ""), put), F.substr(value, F.length(number) + 1))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number: valid if it ends in 0. Every second digit from the right counts double, less 9 if over 9."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, at: bind(
        d.cast("int") * (1 + at % 2), lambda x: F.when(x > 9, x - 9).otherwise(x))), F.lit(0), lambda a, b: a + b)


def is_card(value: Column) -> Column:
    return bind(F.regexp_replace(value, r"\D", ""), lambda digits: F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0))


def card_parts(value: Column) -> Column:
    """A match cut into card numbers and the numbers beside them, such as a year or a security code."""
    def add(s: Column, group: Column) -> Column:
        four = F.concat(s["open"], F.array(group))
        state = lambda done, rest: F.struct(done.alias("done"), rest.alias("open"))
        return F.when(F.size(four) < 4, state(s["done"], four)).otherwise(bind(F.array_join(four, ""), lambda number: F.when(
            number.rlike(r"\d{4}\D?$") & is_card(number), state(F.concat(s["done"], F.array(number)), F.array().cast("array<string>"))).otherwise(
                state(F.concat(s["done"], F.array(four[0])), F.slice(four, 2, 3)))))

    none = F.array().cast("array<string>")
    parts = F.aggregate(F.split(value, "(?<=[ -])"), F.struct(none.alias("done"), none.alias("open")), add, lambda s: F.concat(s["done"], s["open"]))
    return F.when(value.rlike(f"^(?:{FOURS})$"), bind(parts, lambda cut: F.when(
        F.exists(cut, is_card), cut).otherwise(F.array(value)))).otherwise(F.array(value))


def date_order(value: Column) -> Column:
    """Where a numeric date has its month among its numbers and signs: the day comes first if both readings are possible."""
    return F.when(value.rlike("[A-Za-z]{3}"), -1).when(value.rlike(rf"^{DAY}\D{MONTH}\D\d{{4}}$|^\d{{4}}"), 2).otherwise(0)


def date_pieces(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+|[A-Za-z]+|[^A-Za-z\d]+"), F.lit(0))


def day_of(value: Column) -> Column:
    """The day that a date names, in any of the formats; null if there is no such day."""
    name = F.lower(F.regexp_extract(value, NAME, 0))
    named = F.floor((F.instr(F.lit("".join(m[:3].lower() for m in MONTHS)), F.left(name, F.lit(3))) + 2) / 3).cast("string")
    def read(pieces: Column) -> Column:
        month = date_order(value)
        numbers = F.filter(pieces, lambda piece: piece.rlike(r"^\d{1,2}$"))
        first, second = F.get(numbers, F.lit(0)), F.get(numbers, F.lit(1))
        late = (month == 0) | value.rlike(r"^\d{4}")  # the day comes after the month
        return F.try_to_date(F.concat_ws("-", F.regexp_extract(value, r"\d{4}", 0), F.when(month < 0, named).when(late, first).otherwise(second),
                                         F.when((month >= 0) & late, second).otherwise(first)), "y-M-d")
    return bind(date_pieces(value), read)


def write_date(day: Column, like: Column) -> Column:
    """``day`` in the format of the date ``like``."""
    short = like.rlike(r"(?<!\d)\d(?!\d)") | like.rlike("[A-Za-z]{3}") & ~like.rlike(r"(?<!\d)0")
    number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
    n, name = F.dayofmonth(day), F.array(*map(F.lit, MONTHS))[F.month(day) - 1]
    nth = F.when(n.isin(1, 21, 31), "st").when(n.isin(2, 22), "nd").when(n.isin(3, 23), "rd").otherwise("th")
    def put(piece: Column, at: Column) -> Column:
        named = F.when((F.length(piece) < 5) & ~F.lower(piece).isin("may", "june", "july"), F.left(name, F.lit(3))).otherwise(name)
        return (F.when(piece.rlike(r"^\d{4}$"), F.year(day).cast("string")).when(piece.rlike(r"^\d") & (at == date_order(like)), number(F.month(day)))
                .when(piece.rlike(r"^\d"), number(n)).when(piece.isin("st", "nd", "rd", "th"), nth)
                .when(piece.rlike("^[A-Za-z]{3}"), F.when(piece == F.upper(piece), F.upper(named)).when(piece == F.lower(piece), F.lower(named)).otherwise(named))
                .otherwise(piece))
    return F.array_join(F.transform(date_pieces(like), put), "")


def put_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    fill = lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["out"], F.substr(digits, s["at"], F.lit(1))).alias("out"), (
        s["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), fill, lambda s: s["out"])


def kind_of(value: Column) -> Column:
    """Name the kind of a match; null for a long number that is not a card number."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), "email").when(whole(ADDRESS), "address")
            .when(whole(DATE), F.when(day_of(value).isNotNull(), "date"))
            .when(whole(SOCIAL), "social").when(whole(PHONE), "phone")
            .when(is_card(value), "card"))


def pseudonym(value: Column, kind: Column, secret: str) -> Column:
    """The pseudonym of a match, in its own format."""
    digits = F.regexp_replace(value, r"\D", "")
    email = F.concat(F.lit("u"), F.left(F.sha2(F.concat_ws("|", F.lit(secret), F.lower(value)), 256), F.lit(12)), F.lit("@"), F.substring_index(value, "@", -1))
    octet = lambda n: F.split(value, r"\.")[n].cast("bigint")
    word = F.lit(65536).cast("bigint")
    address = bind(feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), word, word, secret), lambda s: F.concat_ws(
        ".", *[F.floor(s[half] / 256) if high else s[half] % 256 for half in ("left", "right") for high in (True, False)]))
    a, b = (F.lit(n).cast("bigint") for n in DAYS)
    moved = lambda days: F.when(days >= DAYS[0] * DAYS[1], value).otherwise(bind(feistel(F.floor(days / DAYS[1]), days % DAYS[1], a, b, secret), lambda s: bind(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (s["left"] * DAYS[1] + s["right"]).cast("int")), lambda day: write_date(day, value))))
    date = bind(F.datediff(day_of(value), F.lit(FIRST_DAY).cast("date")), moved)
    card = put_digits(value, bind(permute_digits(F.left(digits, F.length(digits) - 1), secret), lambda body: F.concat(
        body, F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))))
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "date", date)
            .when(kind == "phone", phone_pseudonym(value, secret)).when(kind == "social", put_digits(value, permute_valid(digits, secret, SOCIAL_DIGITS)))
            .when(kind == "card", card).otherwise(value))


def pseudonymise(documents: DataFrame, secret: str, text: str = "text", into: str = "private") -> DataFrame:
    """``documents`` with a struct column ``into``: the text with pseudonyms, and the kind of each value replaced, in order.

    A null text stays null and has no values. Each row is treated alone, so repeated rows get equal
    results. An existing column ``into`` is replaced; names that begin with ``_`` are reserved.
    """
    names = [c for c in documents.columns if c != into]
    none = F.array().cast("array<string>")
    values = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(F.col(text), F.lit(FOUND), F.lit(0))).otherwise(none)
    rows = documents.select(*names, F.transform(F.coalesce(values, none), lambda v: F.transform(
        card_parts(v), lambda part: F.struct(part.alias("value"), kind_of(part).alias("kind")))).alias("_found"))
    new = F.transform("_found", lambda parts: F.array_join(F.transform(parts, lambda x: pseudonym(x["value"], x["kind"], secret)), ""))
    between = F.split(F.col(text), FOUND, -1)
    mixed = F.array_join(F.zip_with(between, new, lambda plain, other: F.concat(plain, F.coalesce(other, F.lit("")))), "")
    return rows.select(*names, F.struct(
        F.when(F.size("_found") == 0, F.col(text)).otherwise(mixed).alias("text"),
        F.filter(F.transform(F.flatten("_found"), lambda x: x["kind"]), lambda kind: kind.isNotNull()).alias("kinds")).alias(into))


def pseudonym_report(spark: SparkSession, tables: str, secret: str) -> DataFrame:
    """Each row of documents with its personal values replaced, and how many there were."""
    done = F.col("private")
    return pseudonymise(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), secret).select(
        "doc_id", done["text"].alias("text"), F.size(done["kinds"]).cast("bigint").alias("n_replaced"))
