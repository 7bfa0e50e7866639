"""Replace personal data in texts by keyed pseudonyms of the same format, with SQL functions only.

A value is permuted by a Feistel network within all values of its kind: a valid card number becomes another valid
card number, a date another date.  Equal values get equal pseudonyms in every document, so links between documents
survive, and two different values never share one.  Whoever holds the key can undo the permutation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import unused_name

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: How each kind of value looks in a text.
EMAIL = r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
SECRET = r"(?=[apstAPST])(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?" \
    r"(?=(?:[\w+/-]\.?){8})[\w+/-]++(?:\.[\w+/-]++)*+"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?!\w)"
PHONE = (r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|\+1[ .-]?\d{10}(?!\d)|(?<!\d[.,-])[2-9]\d{9}(?![\w-]|[.,]\d))")
FOREIGN_PHONE = r"\+[2-9]\d{0,2}(?:(?:[ .-]\d{2,4}){2,4}|[ .-]?(?:\d{1,5}[ .-])?\d{7,12})(?!\d)"
#: The country code of a foreign number: up to a separator, or as long as its first digits tell.
_COUNTRY = r"^\+(?:\d{1,3}(?=[ .-])|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
IP = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
CARD = r"(?<!\d[.,-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])"
DATE = r"(?<!\d[./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?([./])\d\d?\3(?:19|20)\d\d)(?!(?!T\d\d)[\w/-])"
#: US social security numbers that can have been issued.
SOCIAL = r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
IBAN = (r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)"
        r"(?![\w@%+-]|\.\w)")
_HEX = "[0-9a-fA-F]{1,4}"
IPV6 = rf"(?<!:)(?={_HEX}:)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})(?![\w:])"
_NUMBERS = "|".join((CARD, PHONE, FOREIGN_PHONE, IP, DATE, SOCIAL))
#: Any of them, where no word is under way.  The search tries numbers only where one can begin.
ANY = rf"(?<!\w)(?:(?=[\d+(])(?:{_NUMBERS})|{IPV6}|{IBAN}|{SECRET}|{ACCESS_KEY}|{EMAIL})"

#: Days from 1900 through 2099 are 17 * 4297; an address is two halves of 16 bits.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)
_IP_HALF = 1 << 16
#: Area codes of social security numbers, and what may follow one.
_SOCIAL = (898, 99 * 9999)

#: Alphabets of moving characters: digit, 0 or 1, digit from 2 to 9, letter, capital, letter from a to f, or to p.
_ALPHABETS = "dbDluhp"
_FIRST_SIGNS, _SIZES = (48, 48, 50, 97, 65, 97, 97), (10, 2, 8, 26, 26, 6, 16)
_HEX_DIGITS, _HEX_LETTERS = "0123456789abcdef", "abcdefghijklmnop"
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _code(key: Column, kind: str, turn: Column, half: Column) -> Column:
    """128 hexadecimal digits that the key makes of a half in one round."""
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), half.cast("string")), 512)


def _number(code: Column, first: Column, digits: int) -> Column:
    return F.conv(F.substring(code, first, F.lit(digits)), 16, 10).cast("long")


def _permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: Column, kind: str, use) -> Column:
    """``use(left, right)`` after a Feistel network over pairs of numbers below ``sizes``."""
    def turn(state: Column, number: Column) -> Column:
        moved = F.pmod(state["a"] + _number(_code(key, kind, number, state["b"]), F.lit(1), 12), state["m"])
        return F.named_struct(F.lit("a"), state["b"], F.lit("m"), state["n"], F.lit("b"), moved, F.lit("n"), state["m"])
    start = F.named_struct(F.lit("a"), left.cast("long"), F.lit("m"), F.lit(sizes[0]).cast("long"),
                           F.lit("b"), right.cast("long"), F.lit("n"), F.lit(sizes[1]).cast("long"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda end: use(end["a"], end["b"]))


def _shapes(value: Column) -> Column:
    """The kind of each character: ``d`` digit, ``l`` and ``u`` letter; other characters stay and are not moved."""
    return F.translate(value, _DIGITS + _LOWER + _LOWER.upper(), "d" * 10 + "l" * 26 + "u" * 26)


def _permute_text(value: Column, shapes: Column, key: Column, kind: str) -> Column:
    """Feistel network over texts of one shape: each round shifts the characters of one half, each in its alphabet.

    ``shapes`` may also hold ``b`` (0 or 1), ``D`` (a digit from 2 to 9), ``h`` and ``p`` (letters from a to f, or p).
    """
    def shift(half: Column, shape: Column, code: Column) -> Column:
        def one(place: Column) -> Column:
            alphabet = F.instr(F.lit(_ALPHABETS), F.substring(shape, place, F.lit(1)))
            sign = F.substring(half, place, F.lit(1))
            first, size = [F.element_at(F.array(*map(F.lit, x)), alphabet) for x in (_FIRST_SIGNS, _SIZES)]
            step = _number(code, F.pmod(place - 1, F.lit(31)) * 4 + 1, 4)
            return F.when(alphabet == 0, sign).otherwise(F.char(first + F.pmod(F.ascii(sign) - first + step, size)))
        return F.when(F.length(half) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), one), "")
                      ).otherwise(half)

    def turn(state: Column, number: Column) -> Column:
        return F.named_struct(F.lit("a"), state["b"], F.lit("x"), state["y"],
                              F.lit("y"), state["x"], F.lit("b"),
                              _let(_code(key, kind, number, state["b"]),
                                   lambda code: shift(state["a"], state["x"], code)))

    def network(pair: Column) -> Column:
        text, shape = pair["text"], pair["shape"]
        cut = F.floor(F.length(text) / 2).cast("int")
        start = F.named_struct(F.lit("a"), F.substring(text, F.lit(1), cut), F.lit("x"), F.substring(shape, F.lit(1), cut),
                               F.lit("y"), F.substring(shape, cut + 1, F.length(text)),
                               F.lit("b"), F.substring(text, cut + 1, F.length(text)))
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda end: F.concat(end["a"], end["b"]))

    return _let(F.named_struct(F.lit("text"), value, F.lit("shape"), shapes), network)


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a number whose check digit is still to come."""
    def weighted(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when((F.length(digits) - place) % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighted), F.lit(0), lambda a, b: a + b)


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_check_sum(digits), F.lit(10)).cast("string")


def _into_format(signs: Column, value: Column) -> Column:
    """Digits and letters put where ``value`` has some."""
    def step(state: Column, sign: Column) -> Column:
        moves = sign.rlike("[0-9A-Za-z]")
        return F.named_struct(
            F.lit("n"), state["n"] + F.when(moves, 1).otherwise(0),
            F.lit("t"), F.concat(state["t"], F.when(moves, F.substring(signs, state["n"], F.lit(1))).otherwise(sign)))
    return F.aggregate(F.split(value, ""), F.named_struct(F.lit("n"), F.lit(1), F.lit("t"), F.lit("")), step)["t"]


def _card(value: Column, key: Column) -> Column:
    def checked(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        moved = _let(_permute_text(body, _shapes(body), key, "card"),
                     lambda new: _into_format(F.concat(new, _check_digit(new)), value))
        return F.when(_check_digit(body) == F.right(digits, F.lit(1)), moved).otherwise(value)
    return _let(F.regexp_replace(value, r"\D", ""), checked)


def _phone(value: Column, key: Column) -> Column:
    # The country code stays, and area and exchange codes keep a first digit that is in use (2 to 9).
    def moved(digits: Column) -> Column:
        own = F.right(digits, F.lit(10))
        area, exchange = [F.when(F.substring(own, n, 1) >= "2", "D").otherwise("b") for n in (1, 4)]
        new = _permute_text(own, F.concat(area, F.lit("dd"), exchange, F.lit("dddddd")), key, "phone")
        return _into_format(F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), new), value)
    return _let(F.regexp_replace(value, r"\D", ""), moved)


def _foreign_phone(value: Column, key: Column) -> Column:
    code = F.regexp_extract(value, _COUNTRY, 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    digits = F.regexp_replace(rest, r"\D", "")
    return F.concat(code, _let(_permute_text(digits, _shapes(digits), key, "phone"), lambda new: _into_format(new, rest)))


def _email(value: Column, key: Column) -> Column:
    # Case does not tell addresses apart, so small letters are moved and the capitals put back.
    name = F.regexp_extract(value, r"^(.*)\.", 1)
    moved = _permute_text(F.lower(name), _shapes(F.lower(name)), key, "email")
    cased = F.zip_with(F.split(moved, ""), F.split(name, ""),
                       lambda new, old: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(cased, ""), F.regexp_extract(value, r"\.[^.]*$", 0))


def _social(value: Column, key: Column) -> Column:
    def written(area: Column, rest: Column) -> Column:
        area = area + F.when(area >= 665, 2).otherwise(1)
        parts = ((area, 3), (F.floor(rest / 9999) + 1, 2), (rest % 9999 + 1, 4))
        return F.concat_ws("-", *[F.lpad(number.cast("string"), size, "0") for number, size in parts])
    return _let(F.transform(F.split(value, "-"), lambda x: x.cast("long")), lambda part: _permute_pair(
        part[0] - F.when(part[0] > 666, 2).otherwise(1), (part[1] - 1) * 9999 + part[2] - 1, _SOCIAL, key, "social", written))


def _remainder_97(signs: Column) -> Column:
    """An account number modulo 97, its letters read as 10 to 35."""
    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.pmod(F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55), F.lit(97))
    return F.aggregate(F.split(signs, ""), F.lit(0), step)


def _iban(value: Column, key: Column) -> Column:
    def checked(signs: Column) -> Column:
        country, account = F.substring(signs, 1, 2), F.substring(signs, F.lit(5), F.length(signs))

        def written(new: Column) -> Column:
            check = 98 - _remainder_97(F.concat(new, country, F.lit("00")))
            return _into_format(F.concat(country, F.lpad(check.cast("string"), 2, "0"), new), value)
        valid = _remainder_97(F.concat(account, F.substring(signs, 1, 4))) == 1
        return F.when(valid, _let(_permute_text(account, _shapes(account), key, "iban"), written)).otherwise(value)
    return _let(F.replace(value, F.lit(" "), F.lit("")), checked)


def _ipv6(value: Column, key: Column) -> Column:
    """The pseudonym has all eight groups, as an address that is cut short differs from its full form in writing only."""
    def groups(half: Column) -> Column:
        return F.when(half.isNull(), F.array().cast("array<string>")).otherwise(F.split(half, ":"))

    def moved(halves: Column) -> Column:
        left, right = groups(halves[0]), groups(F.get(halves, F.lit(1)))
        given = F.size(left) + F.size(right)
        full = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(8 - given, F.lit(0))), right)
        letters = F.translate(F.array_join(F.transform(full, lambda g: F.lpad(g, 4, "0")), ""), _HEX_DIGITS, _HEX_LETTERS)
        new = F.translate(_permute_text(letters, F.repeat(F.lit("p"), F.lit(32)), key, "ipv6"), _HEX_LETTERS, _HEX_DIGITS)
        written = F.regexp_replace(F.regexp_replace(new, "(.{4})(?=.)", "$1:"), r"\b0{1,3}(?=\w)", "")
        return F.when(given > 8, value).when(value.rlike("[A-F]"), F.upper(written)).otherwise(written)
    return _let(F.split(F.lower(value), "::"), moved)


def _secret(value: Column, key: Column) -> Column:
    label = F.regexp_extract(value, r"^(?:AKIA|[^:=]*[:=]\s*[\"']?)", 0)
    rest = F.substring(value, F.length(label) + 1, F.length(value))

    def moved(piece: Column, place: Column, is_hex: Column) -> Column:
        own_key = F.when(place == 0, key).otherwise(F.concat_ws("|", key, place.cast("string")))
        shapes = F.when(is_hex, F.translate(_shapes(piece), "l", "h")).otherwise(_shapes(piece))
        return _permute_text(piece, shapes, own_key, "secret")

    # Time grows with the square of a piece's length, so long secrets are moved in pieces, none of them short.
    pieces = F.regexp_extract_all(rest, F.lit(r".{1,256}(?=.{32}|$)"), F.lit(0))
    return F.concat(label, _let(rest.rlike("^[0-9a-f]+$"), lambda is_hex: F.array_join(
        F.transform(pieces, lambda piece, place: moved(piece, place, is_hex)), "")))


def _ip(value: Column, key: Column) -> Column:
    def dotted(*halves: Column) -> Column:
        return F.concat_ws(".", *[F.pmod(F.floor(h / d), F.lit(256)).cast("string") for h in halves for d in (256, 1)])
    return _let(F.transform(F.split(value, r"\."), lambda x: x.cast("long")), lambda part: _permute_pair(
        part[0] * 256 + part[1], part[2] * 256 + part[3], (_IP_HALF, _IP_HALF), key, "ip", dotted))


def _date(value: Column, key: Column) -> Column:
    out = value
    padded = F.regexp_replace(value, r"(?<!\d)(\d)(?!\d)", "0$1")
    for sign, form in (("/", "MM/dd/yyyy"), (".", "dd.MM.yyyy"), ("-", "yyyy-MM-dd")):
        def written(high: Column, low: Column) -> Column:
            return F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (high * _DAYS[1] + low).cast("int")), form)
        day = F.datediff(F.try_to_timestamp(padded, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        moved = _let(day, lambda d: F.when(d.isNull(), value).otherwise(
            _permute_pair(F.floor(d / _DAYS[1]), d % _DAYS[1], _DAYS, key, "date", written)))
        out = F.when(F.contains(value, F.lit(sign)), moved).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by ``ANY``; numbers and dates that fail their check stay as they are."""
    return (F.when(value.rlike(rf"^(?:{SECRET}|{ACCESS_KEY})$"), _secret(value, key))
            .when(F.contains(value, F.lit("@")), _email(value, key))
            .when(value.rlike(rf"^{IP}$"), _ip(value, key))
            .when(value.rlike(rf"^{PHONE}$"), _phone(value, key))
            .when(F.startswith(value, F.lit("+")), _foreign_phone(value, key))
            .when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$"), _date(value, key))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, key))
            .when(F.contains(value, F.lit(":")), _ipv6(value, key))
            .when(value.rlike("^[A-Z]"), _iban(value, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of values found in ``count_col``.

    Covers e-mail addresses, card and bank account numbers (IBAN) that pass their check digits, telephone and US
    social security numbers, IP addresses, valid dates from 1900 to 2099, access keys, and what is assigned to names
    such as ``password`` or ``token``.  A value gets the same pseudonym however it is written: separators, and the case
    of addresses, are kept but not counted.  Every other character stays.  Null texts stay null, with a null count.  A column called ``count_col`` is replaced.

    ``key`` is a secret of the caller.  Spark shows literals in query plans, so treat plans and event logs as
    secret too.
    """
    names = docs.columns
    found, text = F.regexp_extract_all(F.col(text_col), F.lit(ANY), F.lit(0)), F.col(text_col)
    held = unused_name(docs, "found")
    docs = docs.drop(count_col).withColumn(held, found)
    values = F.col(held)
    pieces = F.split(text, ANY, -1)
    new = F.transform(values, lambda v: pseudonym(v, F.lit(key)))
    joined = F.transform(F.array(pieces), lambda p: F.concat(p[0], F.array_join(
        F.zip_with(new, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.concat(a, b)), "")))[0]
    docs = docs.withColumns({text_col: F.when(F.size(values) > 0, joined).otherwise(text), count_col: F.size(values)})
    return docs.withColumn(count_col, F.when(text.isNotNull(), F.col(count_col))).select(
        *[c for c in names if c != count_col], count_col)
