"""Detection, validation and format-preserving pseudonymization of personal identifiers (PII)."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from math import prod

from tillcast.llm.kernels.feistel import FeistelPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_MONTHS = "january february march april may june july august september october november december".split()

# IBAN length by country. For unlisted countries, the longest valid match is used.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTH_BY_COUNTRY = {
    country: length
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}

# Calling codes by typical maximum national number length. Numbers with other codes may have up to 15 digits in total.
_CALLING_CODES_BY_NATIONAL_LENGTH = {
    8: "45 47 65",
    9: "27 31 32 33 34 36 40 41 46 48 61 351 353 380 420 972",
    10: "7 20 30 44 52 81 82 90 91",
    11: "39 55 86",
}
_THREE_DIGIT_CODE_PREFIXES = {
    code[:2]
    for codes in _CALLING_CODES_BY_NATIONAL_LENGTH.values()
    for code in codes.split()
    if len(code) == 3
}
_MIN_PHONE_DIGITS = 8

_MAX_VALUE_LENGTH = 48
_RUNS_ON, _AFTER_HYPHEN, _BEFORE_HYPHEN = map(
    re.compile, (r"[A-Za-z0-9]|\.[0-9]", r"(?<=[0-9]-)", r"-[0-9]")
)


@dataclass(frozen=True)
class Cipher:
    """Format-preserving cipher that decrypts if ``inverse`` is set. A ``tweak`` provides domain separation by type."""

    key: bytes
    inverse: bool = False

    def places(
        self, tweak: str, digits: Sequence[int], radices: Sequence[int]
    ) -> list[int]:
        """Permute a mixed-radix number, given its digits and the radix of each."""
        number = 0
        for digit, radix in zip(digits, radices):
            number = number * radix + digit
        number = FeistelPermutation(self.key, tweak, prod(radices))(
            number, self.inverse
        )
        permuted = []
        for radix in reversed(radices):
            number, digit = divmod(number, radix)
            permuted.append(digit)
        return permuted[::-1]

    def characters(self, tweak: str, value: str) -> str:
        """Encrypt or decrypt a string, preserving the positions of digits, letters and punctuation."""
        alphabets = [_alphabet(character) for character in value]
        indices = self.places(
            tweak, list(map(str.index, alphabets, value)), list(map(len, alphabets))
        )
        return "".join(alphabet[index] for alphabet, index in zip(alphabets, indices))


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier format. ``rewrite`` returns the pseudonym for a ``pattern`` match, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Cipher], str | None]
    needs_bounds: bool = True

    def readings(self, longest_match: re.Match) -> Iterator[re.Match]:
        """Yield the match and its matching prefixes with valid boundaries, as a greedy match may span extra words."""
        text = longest_match.string
        start = longest_match.start()
        matches = (
            self.pattern.fullmatch(text, start, end)
            for end in range(longest_match.end(), start, -1)
        )
        return (match for match in matches if match and self.stands_alone(match))

    def stands_alone(self, match: re.Match) -> bool:
        """Check that a match is not part of a word, a decimal fraction or a longer dotted or hyphenated number.

        A hyphen before a digit is treated as a range separator, unless it could be part of the match and there is no
        value of the same format on its other side.
        """
        text, (start, end) = match.string, match.span()
        if not self.needs_bounds:
            return True
        if _RUNS_ON.match(text, end):
            return False
        if "-" not in match[0] and not match[0].isdigit():
            return True
        preceding_matches = (
            self.pattern.fullmatch(text, pos, start - 1)
            for pos in range(max(start - _MAX_VALUE_LENGTH, 0), start)
        )
        has_left_boundary = not _AFTER_HYPHEN.match(text, start) or any(
            preceding_matches
        )
        return has_left_boundary and (
            not _BEFORE_HYPHEN.match(text, end)
            or bool(self.pattern.match(text, end + 1))
        )


def _pseudonymize_email(match: re.Match, cipher: Cipher) -> str:
    """Pseudonymize the local part and keep the domain. ASCII case variants get the same pseudonym, up to case."""
    local_part, domain = match[0].split("@")
    permuted = cipher.characters(
        f"email {domain.lower()}", local_part.encode().lower().decode()
    )
    cased = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(local_part, permuted)
    )
    return f"{''.join(cased)}@{domain}"


def _pseudonymize_iban(match: re.Match, cipher: Cipher) -> str | None:
    """Pseudonymize an IBAN, keeping the country code and recomputing the two check digits."""
    value = _strip_separators(match[0])
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    has_valid_length = (
        15 <= len(value) == _IBAN_LENGTH_BY_COUNTRY.get(country, len(value)) <= 34
    )
    if not has_valid_length or check_digits != _iban_check_digits(country, account):
        return None
    account = cipher.characters(f"iban {country}", account)
    return _restore_separators(
        country + _iban_check_digits(country, account) + account, match[0]
    )


def _pseudonymize_card(match: re.Match, cipher: Cipher) -> str | None:
    """Pseudonymize a card number, keeping the leading industry identifier and recomputing the Luhn check digit."""
    digits = _strip_separators(match[0])
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + cipher.characters(f"card {digits[0]}", digits[1:-1])
    return _restore_separators(payload + _luhn_check_digit(payload), match[0])


def _pseudonymize_ssn(match: re.Match, cipher: Cipher) -> str | None:
    """Map a valid SSN to another valid one: no part is all zeros, and the area is neither 666 nor above 899."""
    area, group, serial = map(int, match[0].split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area, group, serial = cipher.places(
        "ssn", [area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999]
    )
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _pseudonymize_ip_address(match: re.Match, cipher: Cipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = match[0].split(".")
    valid_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(int(octet) not in valid for octet, valid in zip(octets, valid_ranges)):
        return None
    indices = cipher.places(
        "ip",
        [valid.index(int(octet)) for octet, valid in zip(octets, valid_ranges)],
        list(map(len, valid_ranges)),
    )
    return ".".join(str(valid[index]) for index, valid in zip(indices, valid_ranges))


def _pseudonymize_north_american_phone(match: re.Match, cipher: Cipher) -> str:
    """Pseudonymize the ten national digits, with the same result whether or not the country code is present."""
    digits = _strip_separators(match[0])
    return _restore_separators(
        digits[:-10] + cipher.characters("phone 1", digits[-10:]), match[0]
    )


def _pseudonymize_international_phone(match: re.Match, cipher: Cipher) -> str | None:
    """Pseudonymize a phone number, keeping the calling code or, failing that, the first two digits.

    The number ends at the digit group that reaches the expected length. If that length is unknown, the match may
    include a following number. Each digit beyond the minimum length is therefore permuted with the preceding digits as
    the tweak, so trailing text never changes a phone number's pseudonym.
    """
    digits = _strip_separators(match[0].replace("(0)", ""))
    known_codes = (
        (code, national_length)
        for national_length, codes in _CALLING_CODES_BY_NATIONAL_LENGTH.items()
        for code in codes.split()
    )
    code, national_length = next(
        (entry for entry in known_codes if digits.startswith(entry[0])),
        (digits[:2], len(digits)),
    )
    if (
        len(digits) < _MIN_PHONE_DIGITS
        or len(digits) - len(re.split(r"\D", match[0])[-1])
        >= len(code) + national_length
    ):
        return None
    prefix_length = 3 if digits[:2] in _THREE_DIGIT_CODE_PREFIXES else 2
    permuted = digits[:prefix_length]
    for start, end in pairwise(
        [prefix_length, *range(_MIN_PHONE_DIGITS, len(digits) + 1)]
    ):
        plaintext_prefix = permuted if cipher.inverse else digits[:start]
        permuted += cipher.characters(f"phone {plaintext_prefix}", digits[start:end])
    return _restore_separators(permuted, match[0].replace("(0)", "\0")).replace(
        "\0", "(0)"
    )


def _date(match: re.Match, cipher: Cipher) -> str | None:
    """Pseudonymize a date consistently across formats. Numeric dates are output with a zero-padded month and day."""
    month = match["month"]
    try:
        day = date(
            int(match["year"]),
            int(month) if month.isdigit() else _month_number(month),
            int(match["day"]),
        )
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = FIRST_DAY + timedelta(
        *cipher.places(
            "date", [(day - FIRST_DAY).days], [(LAST_DAY - FIRST_DAY).days + 1]
        )
    )
    fields = {"year": str(day.year), "month": f"{day.month:02}", "day": f"{day.day:02}"}
    if not month.isdigit():
        month_name = _MONTHS[day.month - 1][: None if month.lower() in _MONTHS else 3]
        fields.update(
            month=(
                month_name.upper()
                if month.isupper()
                else month_name if month.islower() else month_name.title()
            )
        )
        fields.update(day=str(day.day))
    formatted = match[0]
    for field in sorted(fields, key=match.start, reverse=True):
        start, end = (offset - match.start() for offset in match.span(field))
        formatted = formatted[:start] + fields[field] + formatted[end:]
    return formatted


def _compile_at_boundary(pattern: str, flags: int = 0) -> re.Pattern:
    """Compile a pattern so that a match cannot start inside a word, a decimal fraction or a dotted number."""
    return re.compile(rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})", re.ASCII | flags)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS + [name[:3] for name in _MONTHS])})"

# In priority order: when matches overlap, the earlier format takes precedence.
FORMATS = (
    IdentifierFormat(
        "email",
        re.compile(r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}"),
        _pseudonymize_email,
    ),
    IdentifierFormat(
        "iban",
        _compile_at_boundary(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    IdentifierFormat(
        "phone", _compile_at_boundary(r"\+1\d{10}"), _pseudonymize_north_american_phone
    ),
    IdentifierFormat(
        "phone",
        _compile_at_boundary(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        ),
        _pseudonymize_north_american_phone,
    ),
    IdentifierFormat(
        "phone",
        _compile_at_boundary(r"\+1 \d{3} \d{3}[ .-]?\d{4}"),
        _pseudonymize_north_american_phone,
    ),
    IdentifierFormat(
        "card",
        _compile_at_boundary(
            r"(?<!\+)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _pseudonymize_card,
    ),
    IdentifierFormat(
        "ssn", _compile_at_boundary(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    IdentifierFormat(
        "ip", _compile_at_boundary(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    IdentifierFormat(
        "date",
        _compile_at_boundary(rf"{_YEAR}([-/]){_MONTH}\2{_DAY}(?:T[\d:.+-]{{4,24}}Z?)?"),
        _date,
    ),
    IdentifierFormat(
        "date", _compile_at_boundary(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _date
    ),
    IdentifierFormat("date", _compile_at_boundary(rf"{_MONTH}/{_DAY}/{_YEAR}"), _date),
    IdentifierFormat(
        "date",
        _compile_at_boundary(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}", re.IGNORECASE),
        _date,
    ),
    IdentifierFormat(
        "date",
        _compile_at_boundary(rf"{_DAY} {_MONTH_NAME_PATTERN},? {_YEAR}", re.IGNORECASE),
        _date,
    ),
    IdentifierFormat(
        "phone",
        _compile_at_boundary(r"\+[2-9](?:[ ()/-]{0,2}\d){7,15}"),
        _pseudonymize_international_phone,
    ),
    IdentifierFormat(
        "phone",
        _compile_at_boundary(r"\d{3} \d{3}[ -]\d{4}"),
        _pseudonymize_north_american_phone,
    ),
)


def _alphabet(character: str) -> str:
    """Return a character's substitution alphabet: letters or digits of the same case and script, otherwise itself."""
    for ascii_alphabet in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ):
        if character in ascii_alphabet:
            return ascii_alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(candidate) == category
    )


def _strip_separators(formatted: str) -> str:
    return "".join(filter(str.isalnum, formatted))


def _restore_separators(value: str, template: str) -> str:
    characters = iter(value)
    return "".join(
        next(characters) if template_char.isalnum() else template_char
        for template_char in template
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02}"


def _month_number(name: str) -> int:
    return [month[:3] for month in _MONTHS].index(name[:3].lower()) + 1
