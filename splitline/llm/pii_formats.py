"""PII formats: how each is detected, validated, encoded as digits and formatted back to text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    floor,
    get,
    least,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_to_date,
    unhex,
    when,
    zip_with,
)

from splitline.functions.arrays import bind_once

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

# Check letters for Spanish identity numbers, indexed by the number modulo 23.
IDENTITY_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

# Lowercase letter ranges as (first, last, step): Latin and its extensions, Greek, Cyrillic and Armenian.
LOWER_CASE_RANGES = (
    *(
        ("a", "z", 1),
        ("à", "ö", 1),
        ("ø", "þ", 1),
        ("ā", "ķ", 2),
        ("ĺ", "ň", 2),
        ("ŋ", "ŷ", 2),
        ("ź", "ž", 2),
    ),
    *(
        ("ạ", "ỹ", 2),
        ("α", "ρ", 1),
        ("σ", "ω", 1),
        ("а", "я", 1),
        ("ѐ", "џ", 1),
        ("ա", "ֆ", 1),
    ),
)
# Uncased letter ranges as inclusive (first, last) code points.
UNCASED_RANGES = {
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0621, 0x064A),
    "Devanagari": (0x0905, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Georgian": (0x10D0, 0x10F0),
    "Hiragana": (0x3041, 0x3096),
    "Katakana": (0x30A1, 0x30FA),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}

# Thai, Japanese, Chinese and Korean text can be directly adjacent to a value, with no separating space.
_UNSPACED_SCRIPTS = r"\u0E01-\u0E4E\u3041-\u30FA\u30FC\u3400-\u9FFF\uAC00-\uD7A3"
WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
# A match must not be adjacent to other letters or digits, or be part of a longer decimal or dotted number.
_LEFT_BOUNDARY = rf"(?<!{WORD_CHARACTER})(?<!\d\.)"
_RIGHT_BOUNDARY = rf"(?!{WORD_CHARACTER}|\.\d)"
# Digit groups may be separated by thin or non-breaking spaces as well as regular ones.
_SPACES = r" \u00A0\u2007\u2009\u202F"


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace every match of `pattern` with `replacement(match, index)`, where the index is zero-based."""
    replacements = transform(regexp_extract_all(text, lit(pattern), 0), replacement)
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda prefix, new_value: concat_ws("", prefix, new_value),
        ),
        "",
    )


class PiiFormat:
    """Base class for PII values that match `pattern`. Only their `parts` (decimal digits by default) are permuted.

    Formats of the same `kind` share a permutation, so a value maps consistently regardless of its formatting.
    """

    kind: str
    pattern: str
    parts = r"\d"
    before, after = _LEFT_BOUNDARY, _RIGHT_BOUNDARY

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    def digits(self, value: Column) -> Column:
        """Encode `value` as an array of (`digit`, `radix`) structs."""
        return transform(
            regexp_extract_all(value, lit(self.parts), 0),
            lambda part, i: self._read(part, i),
        )

    def write(self, value: Column, digits: Column) -> Column:
        """Return `value` with its parts replaced by the decoded `digits`."""
        return replace_matches(
            value, self.parts, lambda part, i: self._spell(part, i, digits[i])
        )

    def _read(self, part: Column, index: Column) -> Column:
        return _digit_struct(part, lit(10))

    def _spell(self, part: Column, index: Column, digit: Column) -> Column:
        return digit.cast("string")


class AlphabetFormat(PiiFormat):
    """A format whose parts are single characters, each replaced from the same code point range in `alphabets`."""

    alphabets: tuple[range, ...]

    def _read(self, part, index):
        return bind_once(
            self._alphabet(part),
            lambda alphabet: _digit_struct(
                (F.ascii(part) - alphabet[0]) / alphabet[1], alphabet[2]
            ),
        )

    def _spell(self, part, index, digit):
        code_point = bind_once(
            self._alphabet(part), lambda alphabet: alphabet[0] + digit * alphabet[1]
        )
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    def _alphabet(self, part: Column) -> Column:
        """Return [first code point, step, size] of the alphabet containing `part`, defaulting to `part` alone."""
        code_point = F.ascii(part)
        alphabets = lit(
            [
                [alphabet.start, alphabet.step, len(alphabet)]
                for alphabet in self.alphabets
            ]
        )

        def contains_part(alphabet: Column) -> Column:
            return (code_point - alphabet[0]).between(
                0, alphabet[1] * alphabet[2] - 1
            ) & ((code_point - alphabet[0]) % alphabet[1] == 0)

        return coalesce(
            get(F.filter(alphabets, contains_part), 0),
            array(code_point, lit(1), lit(1)),
        )


class Email(AlphabetFormat):
    """An email address. Digits and letters are replaced with others of the same script and case.

    The top-level domain is preserved, as are combining marks and letters outside `LOWER_CASE_RANGES`, their
    uppercase equivalents and `UNCASED_RANGES`.
    """

    # Exclude U+FE0F: it is a combining mark, but it modifies an emoji rather than a letter.
    _LOCAL = rf"[\p{{L}}\p{{M}}\p{{N}}._%+\-&&[^{_UNSPACED_SCRIPTS}\uFE0F]]"
    _TOP_LEVEL = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]][\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]{{1,23}}|[{_UNSPACED_SCRIPTS}]{{2,24}}"

    kind = "email"
    pattern = (
        rf"(?:{_LOCAL}{{1,64}}+|[{_UNSPACED_SCRIPTS}]{{1,16}}+)@"
        rf"(?:[\p{{L}}\p{{M}}\p{{N}}-]{{1,63}}+\.){{1,8}}(?:{_TOP_LEVEL})"
    )
    before, after = rf"(?<!{_LOCAL})", rf"(?!{WORD_CHARACTER})"
    parts = r"[\p{L}\d&&[\x00-\uFFFF]](?=.*\.)"
    alphabets = (
        range(ord("0"), ord("9") + 1),
        *(
            range(ord(first), ord(last) + 1, step)
            for first, last, step in LOWER_CASE_RANGES
        ),
        *(
            range(ord(first.upper()), ord(last.upper()) + 1, step)
            for first, last, step in LOWER_CASE_RANGES
        ),
        *(range(first, last + 1) for first, last in UNCASED_RANGES.values()),
    )


class BankAccount(PiiFormat):
    """An IBAN with a valid checksum. The account digits are permuted and the check digits are recomputed."""

    kind = "iban"
    pattern = "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?:[{_SPACES}]?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    before = rf"(?=[A-Z]{{2}}\d){_LEFT_BOUNDARY}"
    parts = r"(?<=....)\d"

    def is_valid(self, value):
        return self._remainder(value) == 1

    def write(self, value, digits):
        def set_check_digits(zeroed_iban: Column) -> Column:
            return overlay(
                zeroed_iban,
                lpad((98 - self._remainder(zeroed_iban)).cast("string"), 2, "0"),
                3,
            )

        return bind_once(
            overlay(super().write(value, digits), lit("00"), 3), set_check_digits
        )

    @staticmethod
    def _remainder(value: Column) -> Column:
        rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
        numbers = transform(
            regexp_extract_all(rotated, lit(r"\w"), 0),
            lambda c: conv(c, 36, 10).cast("int"),
        )
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )


class PaymentCard(PiiFormat):
    """A card number of 13 to 19 digits that passes the Luhn check.

    The first two digits, which identify the network, are preserved, and the check digit is recomputed.

    One in ten numbers passes by chance. To limit false positives, an ungrouped number that is not 16 digits long
    must start with 2 to 6, as bank cards do. This excludes epoch timestamps, ISBNs and IDs in URLs. A grouped
    number must not start with a year, which excludes lists of years and prevents a year preceding a card number
    from being matched as its first group.
    """

    kind = "card"
    pattern = (
        r"[2-6]\d{12,18}|\d{16}|(?!19|20)\d{4}"
        rf"(?:(?:[{_SPACES}]\d{{4}}){{3}}|(?:-\d{{4}}){{3}}|[{_SPACES}-]\d{{6}}[{_SPACES}-]\d{{4,5}})"
    )
    parts = r"(?<=..)\d(?!$)"

    def is_valid(self, value):
        return self._luhn_sum(value) % 10 == 0

    def write(self, value, digits):
        def append_check_digit(payload: Column) -> Column:
            return concat(
                payload,
                pmod(-self._luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
                    "string"
                ),
            )

        return bind_once(
            regexp_replace(super().write(value, digits), r"\d$", ""), append_check_digit
        )

    @staticmethod
    def _luhn_sum(value: Column) -> Column:
        reversed_digits = reverse(regexp_extract_all(value, lit(r"\d"), 0)).cast(
            "array<int>"
        )
        terms = transform(
            reversed_digits,
            lambda n, i: when((i % 2 == 0) | (n == 9), n).otherwise(2 * n % 9),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term)


class NorthAmericanPhone(PiiFormat):
    """A ten-digit phone number identified by +1, parentheses or separators. The country code is preserved."""

    kind = "phone"
    pattern = (
        rf"\+1[{_SPACES}.-]?(?:\(\d{{3}}\)|\d{{3}})[{_SPACES}.-]?\d{{3}}[{_SPACES}.-]?\d{{4}}"
        rf"|(?:1[.-])?(?:\(\d{{3}}\)[{_SPACES}]?\d{{3}}[{_SPACES}.-]|\d{{3}}-\d{{3}}-|\d{{3}}\.\d{{3}}\.)\d{{4}}"
    )
    parts = r"\d(?=(?:\D*\d){0,9}$)"


class InternationalPhone(PiiFormat):
    """A phone number with a leading plus sign and 8 to 15 digits, of which the first two are preserved.

    A hyphenated number or date that follows it is excluded from the match.
    """

    _NEXT_DIGIT = rf"\)?[{_SPACES}.-]?\(?\d"
    _NEIGHBOUR = rf"[{_SPACES}](?:\d{{3}}-\d{{2,3}}-\d{{4}}|\d{{4}}-\d\d-\d\d)"

    kind = "phone"
    pattern = rf"\+[2-9](?:{_NEXT_DIGIT}){{7}}(?:(?!{_NEIGHBOUR}){_NEXT_DIGIT}){{0,7}}"
    parts = r"(?<=\d\D{0,3}\d\D{0,3})\d"


class SocialSecurityNumber(PiiFormat):
    """A structurally valid US SSN: no field is all zeros, and the area number is below 900 and not 666."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    parts = r"\d+"

    def _read(self, part, index):
        number = part.cast("int")
        return _digit_struct(
            number - 1 - ((index == 0) & (number > 666)).cast("int"),
            lit([898, 99, 9999])[index],
        )

    def _spell(self, part, index, digit):
        return _zero_pad_like(
            part, digit + 1 + ((index == 0) & (digit + 1 >= 666)).cast("int")
        )


class SpanishIdentityNumber(PiiFormat):
    """A DNI (eight digits) or NIE (X, Y or Z followed by seven digits) with a valid check letter."""

    kind = "dni"
    pattern = r"(?:\d|[XYZ]-?)\d{7}-?[A-Z]"

    def is_valid(self, value):
        return value.endswith(self._check_letter(value))

    def write(self, value, digits):
        return bind_once(
            super().write(value, digits),
            lambda new_value: overlay(
                new_value, self._check_letter(new_value), F.length(new_value)
            ),
        )

    @staticmethod
    def _check_letter(value: Column) -> Column:
        number = translate(regexp_replace(value, "-|.$", ""), "XYZ", "012").try_cast(
            "int"
        )
        return substring(lit(IDENTITY_LETTERS), number % len(IDENTITY_LETTERS) + 1, 1)


class IpAddress(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ipv4"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"] * 4)
    parts = r"\d+"

    def _read(self, part, index):
        is_padded = part.rlike("^0.").cast("int")
        upper_bound = least(F.pow(10, F.length(part) - is_padded), lit(256))
        return _digit_struct(
            part.cast("int") - self._lowest(part), upper_bound - self._lowest(part)
        )

    def _spell(self, part, index, digit):
        return _zero_pad_like(part, digit + self._lowest(part))

    @staticmethod
    def _lowest(part: Column) -> Column:
        return (
            when(part.rlike("^[1-9]."), F.pow(10, F.length(part) - 1))
            .otherwise(0)
            .cast("int")
        )


class Ipv6Address(AlphabetFormat):
    """A global unicast IPv6 address.

    The first digit and all zeros are preserved, so the expanded and compressed forms map consistently.
    """

    _GROUP = r"(?::\p{XDigit}{1,4})"

    kind = "ipv6"
    pattern = rf"[23]\p{{XDigit}}{{3}}(?:{_GROUP}{{7}}|{_GROUP}{{1,5}}:{_GROUP}{{1,5}})"
    parts = r"(?<!^)[^0:]"
    alphabets = tuple(
        range(ord(first), ord(last) + 1) for first, last in ("19", "af", "AF")
    )

    def is_valid(self, value):
        return regexp_count(value, lit(":")) <= 7


class Date(PiiFormat):
    """A date from 1900 to 2099, parsed and formatted with the first matching pattern in `LAYOUTS`."""

    LAYOUTS = (
        *(
            "yyyy-MM-dd",
            "yyyy/MM/dd",
            "dd.MM.yyyy",
            "dd-MM-yyyy",
            "dd/MM/yyyy",
            "MM/dd/yyyy",
        ),
        *("d.M.yyyy", "d/M/yyyy", "M/d/yyyy", "d MMMM yyyy", "MMMM d, yyyy"),
    )
    _MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
    _YEAR = r"(?:19|20)\d\d"
    _FIRST_DAY = "1900-01-01"
    # The years 1900 to 2099 contain 73,049 = 17 * 4297 days.
    _RADICES = (17, 4297)

    kind = "date"
    pattern = rf"{_YEAR}[-/]\d\d[-/]\d\d|(?:\d\d?[-./]\d\d?[-./]|\d\d? {_MONTH} |{_MONTH} \d\d?, ){_YEAR}"
    after = rf"(?:(?=T\d\d:)|{_RIGHT_BOUNDARY})"

    def is_valid(self, value):
        return self._in_own_layout(value, lambda date, _: date).isNotNull()

    def digits(self, value):
        high_radix, low_radix = map(lit, self._RADICES)
        day_offset = datediff(
            self._in_own_layout(value, lambda date, _: date), lit(self._FIRST_DAY)
        )
        return bind_once(
            day_offset,
            lambda n: array(
                _digit_struct(floor(n / low_radix), high_radix),
                _digit_struct(n % low_radix, low_radix),
            ),
        )

    def write(self, value, digits):
        new_date = date_add(
            lit(self._FIRST_DAY), digits[0] * self._RADICES[1] + digits[1]
        )
        return self._in_own_layout(value, lambda _, fmt: date_format(new_date, fmt))

    def _in_own_layout(
        self, value: Column, result_fn: Callable[[Column, str], Column]
    ) -> Column:
        parsed_dates = {fmt: try_to_date(value, fmt) for fmt in self.LAYOUTS}
        return coalesce(
            *(
                when(date_format(date, fmt) == value, result_fn(date, fmt))
                for fmt, date in parsed_dates.items()
            )
        )


FORMATS = (
    Email(),
    BankAccount(),
    NorthAmericanPhone(),
    InternationalPhone(),
    PaymentCard(),
    SocialSecurityNumber(),
    SpanishIdentityNumber(),
    IpAddress(),
    Ipv6Address(),
    Date(),
)
KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in FORMATS))


def _digit_struct(digit: Column, radix: Column) -> Column:
    return struct(digit.cast("int").alias("digit"), radix.cast("int").alias("radix"))


def _zero_pad_like(part: Column, number: Column) -> Column:
    return lpad(number.cast("string"), F.length(part), "0")
