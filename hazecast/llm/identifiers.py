"""PII identifier formats: how each is detected, validated, encoded as a mixed-radix numeral and formatted again.

Formatting any numeral produces a valid identifier of the same kind with the same punctuation. Length is also
preserved, except for month names.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    overlay,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from hazecast.llm.feistel import bind

# Match only standalone numbers, not parts of a word, a decimal or a longer dotted number.
_BEFORE = r"(?<![\w+])(?<!\d[.])"
_AFTER = r"(?!\w|[.]\d)"
# A date may be followed directly by "T" and a time, as in ISO 8601 timestamps.
_DATE_END_PATTERN = r"(?![^\WT]|[.]\d)"


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, r"\d").cast("array<int>")


def _numbers(value: Column) -> Column:
    return _extract_all(value, r"\d+").cast("array<int>")


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating separators and values into one string, starting with the first separator."""
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `value` with the corresponding element of `replacements`."""
    return interleave(split(value, pattern), replacements.cast("array<string>"))


class IdentifierFormat(ABC):
    """Base class for identifier formats. `pattern` matches values of this `kind`, and methods only receive matches."""

    kind: str
    pattern: str

    @property
    def search_pattern(self) -> str:
        """Regex that matches a value plus any adjacent tokens that only validation can rule out."""
        return self.pattern

    def readings(self, match: Column) -> Column | None:
        """Return the candidate values in a `search_pattern` match, most likely first, or None if matches are exact."""
        return None

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the identifying part of `value` as an integer array, independent of punctuation."""

    def radices(self, value: Column) -> Column:
        return array_repeat(lit(10), size(self.symbols(value)))

    @abstractmethod
    def write(self, value: Column, symbols: Column) -> Column:
        """Return `value` with its identifying part replaced by `symbols`."""


class _AlphabetFormat(IdentifierFormat):
    """Substitutes each character matched by `_changing` within its alphabet, given as a first and last character."""

    _alphabets: tuple[str, ...]
    _changing: str

    def _alphabet_of(self, char: Column) -> Column:
        alphabets = split(lit(" ".join(self._alphabets)), " ")
        return array_max(
            F.filter(alphabets, lambda alphabet: F.ascii(alphabet) <= F.ascii(char))
        )

    def symbols(self, value: Column) -> Column:
        return transform(
            _extract_all(value, self._changing),
            lambda char: F.ascii(char) - F.ascii(self._alphabet_of(char)),
        )

    def radices(self, value: Column) -> Column:
        alphabets = transform(_extract_all(value, self._changing), self._alphabet_of)
        return transform(
            alphabets,
            lambda alphabet: F.ascii(reverse(alphabet)) - F.ascii(alphabet) + 1,
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def decode_symbol(original_char: Column, symbol: Column) -> Column:
            return format_string(
                "%c", F.ascii(self._alphabet_of(original_char)) + symbol
            )

        return _replace_matches(
            value,
            self._changing,
            zip_with(_extract_all(value, self._changing), symbols, decode_symbol),
        )


class Email(_AlphabetFormat):
    """Email addresses. Letters and digits in the local part are replaced within their script. The domain is preserved.

    Scripts written without spaces are excluded from the local part, because its start would be ambiguous.
    """

    kind = "email"
    _IN_MAILBOX = r"[\w.%+\-[\u00C0-\u0DFF\u1E00-\u1FFF&&[\p{L}\p{M}]]]"
    pattern = (
        rf"(?<!{_IN_MAILBOX}){_IN_MAILBOX}"
        + r"{1,64}+@[\p{L}\p{N}-]{1,63}+(?:[.][\p{L}\p{N}-]{1,63}+){1,8}+"
    )
    # Digits, and Latin, Greek, Cyrillic, Hebrew, Arabic and Devanagari letters.
    _alphabets = (
        *"09 AZ az ÀÖ ØÞ ßö øÿ Āſ Ạỹ ΑΡ ΣΩ άώ АЯ ая ѐџ".split(),
        *("\u05d0\u05ea", "\u0621\u063a", "\u0641\u064a", "\u0905\u0939"),
    )
    _changing = f"[{''.join(map('-'.join, _alphabets))}](?=.*@)"


class Ipv6Address(_AlphabetFormat):
    """Global, private and link-local IPv6 addresses. The first group identifies the address type and is preserved."""

    kind = "ipv6"
    _GROUP = r"(?::\p{XDigit}{1,4})"
    pattern = (
        _BEFORE
        + r"(?i:[23]\p{XDigit}{3}(?!::)|f[cd]\p{XDigit}{2}|fe80)"
        + rf"(?:{_GROUP}{{7}}|{_GROUP}{{0,5}}:{_GROUP}{{1,6}})"
        + _AFTER
    )
    _alphabets = ("09", "AF", "af")
    _changing = r"(?<=.{4})\p{XDigit}"


class Iban(IdentifierFormat):
    """IBANs. Account digits are replaced, the two check digits are recomputed, and letters are preserved."""

    kind = "iban"
    pattern = (
        _BEFORE
        + r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)"
        + _AFTER
    )

    @staticmethod
    def _remainder(value: Column) -> Column:
        rotated = _extract_all(
            concat(substr(value, lit(5)), left(value, lit(4))), r"\w"
        )
        numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def readings(self, match: Column) -> Column:
        return array(
            *(substring_index(match, " ", n_groups) for n_groups in range(9, 3, -1))
        )

    def is_valid(self, value: Column) -> Column:
        return (self._remainder(value) == 1) & substring(value, 3, 2).between(
            "02", "98"
        )

    def symbols(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(5)))

    def write(self, value: Column, symbols: Column) -> Column:
        zeroed_iban = _replace_matches(value, r"\d", concat(lit([0, 0]), symbols))
        return bind(
            zeroed_iban,
            lambda iban: overlay(
                iban, format_string("%02d", 98 - self._remainder(iban)), 3
            ),
        )


class Card(IdentifierFormat):
    """Card numbers that pass the Luhn check. The first digit is preserved and the check digit is recomputed."""

    kind = "card"
    pattern = (
        _BEFORE
        + r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        + _AFTER
    )
    # Five to seven digit groups contain at most one card number. A year followed by four more groups is excluded.
    search_pattern = (
        _BEFORE
        + r"(?!20\d\d [2-6]\d{3}(?: \d{4}){3})"
        + pattern.removeprefix(_BEFORE)
        + r"(?:(?:[ -]\d{4}){1,3}(?!\w|[-./]\d| \d{4}))?"
    )

    def readings(self, match: Column) -> Column:
        return regexp_extract_all(match, lit(f"(?=({self.pattern}))"), 1)

    @staticmethod
    def _luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return (
            aggregate(
                transform(reverse(digits), weight_digit), lit(0), lambda acc, n: acc + n
            )
            % 10
        )

    def is_valid(self, value: Column) -> Column:
        return self._luhn(_extract_digits(value)) == 0

    def symbols(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(2), length(value) - 2))

    def write(self, value: Column, symbols: Column) -> Column:
        payload = array_prepend(symbols, left(value, lit(1)).cast("int"))
        return _replace_matches(
            value,
            r"\d",
            array_append(payload, (10 - self._luhn(array_append(payload, 0))) % 10),
        )


class SocialSecurityNumber(IdentifierFormat):
    """US Social Security numbers. The area is 001 to 899 excluding 666, and the group and serial are nonzero."""

    kind = "ssn"
    pattern = _BEFORE + r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}" + _AFTER

    def symbols(self, value: Column) -> Column:
        parts = _numbers(value)
        return array(
            parts[0] - when(parts[0] > 666, 2).otherwise(1), parts[1] - 1, parts[2] - 1
        )

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def write(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + when(symbols[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class Phone(IdentifierFormat):
    """North American and "+"-prefixed international phone numbers.

    North American numbers have their last ten digits replaced. Other numbers keep their first two digits.
    """

    kind = "phone"
    pattern = (
        _BEFORE
        + r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}(?:[.-]\d{4}| \d{4}(?![-/]\d| \d{4}))"
        + r"|\+1(?:[ ().-]{0,2}\d){10}|\+[2-9](?:[ ().-]{0,2}\d){7,14}(?![-/]\d))"
        + _AFTER
    )

    @staticmethod
    def _n_fixed(value: Column) -> Column:
        return when(value.rlike(r"^\+[2-9]"), 2).otherwise(
            size(_extract_digits(value)) - 10
        )

    def symbols(self, value: Column) -> Column:
        return F.slice(_extract_digits(value), self._n_fixed(value) + 1, 15)

    def write(self, value: Column, symbols: Column) -> Column:
        return _replace_matches(
            value,
            r"\d",
            concat(F.slice(_extract_digits(value), 1, self._n_fixed(value)), symbols),
        )


class IpAddress(IdentifierFormat):
    """IPv4 addresses. Each octet is replaced by one with the same number of digits."""

    kind = "ipv4"
    _OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = _BEFORE + rf"{_OCTET}(?:[.]{_OCTET}){{3}}" + _AFTER

    @staticmethod
    def _lowest(octet: Column) -> Column:
        return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)

    def symbols(self, value: Column) -> Column:
        return transform(_numbers(value), lambda octet: octet - self._lowest(octet))

    def radices(self, value: Column) -> Column:
        return transform(
            _numbers(value),
            lambda octet: when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        return _replace_matches(
            value,
            r"\d+",
            zip_with(
                _numbers(value),
                symbols,
                lambda octet, offset: self._lowest(octet) + offset,
            ),
        )


def _group_days_by_format() -> list[str]:
    """Group the days of a leap year, as MMDD, by padding and day/month ambiguity. February 29 has its own group."""

    def get_format_key(day: date) -> tuple[bool, ...]:
        return (
            day.month < 10,
            day.day < 10,
            day.day <= 12,
            (day.month, day.day) == (2, 29),
        )

    days = sorted(
        (date(2000, 1, 1) + timedelta(offset) for offset in range(366)),
        key=get_format_key,
    )
    return [
        " ".join(f"{day:%m%d}" for day in group)
        for _, group in groupby(days, get_format_key)
    ]


class Date(IdentifierFormat):
    """Valid calendar dates from 1900 to 2099. A date gets the same pseudonym in every format.

    A date like 03/04/1984 is parsed month first, and one like 31/12/1984 day first. To preserve field order and
    padding, a date is only mapped to a day in the same format group, in any year.
    """

    kind = "date"
    _MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
    pattern = (
        _BEFORE
        + r"(?:\d{4}(?:-\d\d-|/\d\d/)\d\d|(?:\d\d[.]\d\d[.]|\d\d?/\d\d?/|\d\d?-\d\d?-"
        + rf"|\d\d? (?:{_MONTHS}) |(?:{_MONTHS}) \d\d?, )\d{{4}})"
        + _DATE_END_PATTERN
    )
    _YEARS, _LEAP_YEARS, _LEAP_DAY = range(1900, 2100), range(1904, 2100, 4), 229
    # The 49 leap years are encoded as two base-7 digits.
    _LEAP_RADIX = 7

    def _month_names(self) -> Column:
        return split(lit(self._MONTHS), "[|]")

    @staticmethod
    def _order(value: Column) -> Column:
        is_month_first = value.rlike(r"^(?:[A-Z]|(?:0?\d|1[0-2])[-/])")
        return split(
            when(value.rlike(r"^\d{4}"), "y m d")
            .when(is_month_first, "m d y")
            .otherwise("d m y"),
            " ",
        )

    def _read(
        self, value: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        """Parse `value` and call `func` with its year, its month and day as MMDD, and the days in its format group."""

        def parse_field(field: Column) -> Column:
            return coalesce(
                field.try_cast("int"),
                array_position(self._month_names(), field).cast("int"),
            )

        def apply_to_fields(fields: Column) -> Column:
            month_day = 100 * fields["m"] + fields["d"]
            groups = array(
                *(split(lit(days), " ") for days in _group_days_by_format())
            ).cast("array<array<int>>")
            return func(
                fields["y"],
                month_day,
                flatten(F.filter(groups, lambda days: array_contains(days, month_day))),
            )

        return bind(
            map_from_arrays(
                self._order(value), transform(_extract_all(value, r"\w+"), parse_field)
            ),
            apply_to_fields,
        )

    def is_valid(self, value: Column) -> Column:
        def is_valid_date(
            year: Column, month_day: Column, format_group: Column
        ) -> Column:
            is_leap_year = (year >= self._LEAP_YEARS.start) & (year % 4 == 0)
            in_range = year.between(self._YEARS[0], self._YEARS[-1])
            return (
                in_range
                & (size(format_group) > 0)
                & ((month_day != self._LEAP_DAY) | is_leap_year)
            )

        return self._read(value, is_valid_date)

    def symbols(self, value: Column) -> Column:
        def encode_date(
            year: Column, month_day: Column, format_group: Column
        ) -> Column:
            leap_year_index = (year - self._LEAP_YEARS.start) / 4
            regular_symbols = array(
                year - self._YEARS.start, array_position(format_group, month_day) - 1
            )
            leap_day_symbols = array(
                leap_year_index / self._LEAP_RADIX, leap_year_index % self._LEAP_RADIX
            )
            return (
                when(month_day == self._LEAP_DAY, leap_day_symbols)
                .otherwise(regular_symbols)
                .cast("array<int>")
            )

        return self._read(value, encode_date)

    def radices(self, value: Column) -> Column:
        def get_radices(_: Column, month_day: Column, format_group: Column) -> Column:
            regular_radices = array(lit(len(self._YEARS)), size(format_group))
            return when(
                month_day == self._LEAP_DAY, lit([self._LEAP_RADIX] * 2)
            ).otherwise(regular_radices)

        return self._read(value, get_radices)

    def write(self, value: Column, symbols: Column) -> Column:
        def decode_date(_: Column, month_day: Column, format_group: Column) -> Column:
            """Decode `symbols` to a YYYYMMDD integer."""
            leap_year = self._LEAP_YEARS.start + 4 * (
                symbols[0] * self._LEAP_RADIX + symbols[1]
            )
            regular_date = (
                10_000 * (self._YEARS.start + symbols[0]) + format_group[symbols[1]]
            )
            return when(
                month_day == self._LEAP_DAY, 10_000 * leap_year + month_day
            ).otherwise(regular_date)

        def format_date(ymd: Column) -> Column:
            def format_field(original: Column, name: Column) -> Column:
                number = (
                    when(name == "y", ymd / 10_000)
                    .when(name == "m", ymd / 100 % 100)
                    .otherwise(ymd % 100)
                )
                padded = lpad(number.cast("int").cast("string"), length(original), "0")
                return when(
                    original >= "A", self._month_names()[number.cast("int") - 1]
                ).otherwise(padded)

            return _replace_matches(
                value,
                r"\w+",
                zip_with(_extract_all(value, r"\w+"), self._order(value), format_field),
            )

        return bind(self._read(value, decode_date), format_date)


# In priority order: if two formats match at the same position, the earlier one takes precedence.
FORMATS = (
    Email(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Phone(),
    IpAddress(),
    Ipv6Address(),
    Date(),
)
