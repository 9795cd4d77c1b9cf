"""Detection patterns, validation and format-preserving pseudonymization for each PII type.

Each function returns the pseudonym for a matched string, or None if it fails validation. The
normalized value is permuted, so the same value gets the same pseudonym however it is formatted.
Narrow date formats are the only exception (see ``dates``).
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

from starmart.llm.pii.dates import (
    NUMERIC_DATE_PATTERN,
    TEXTUAL_DATE_PATTERN,
    numeric_date,
    worded_date,
)
from starmart.llm.pii.feistel import FeistelPermutation

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "BR": 29,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}
# Valid area, group and serial numbers for a US Social Security number.
SSN_FIELD_RANGES = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Valid area codes and exchanges for North American (NANP) phone numbers.
PHONE_CODES = range(200, 1000)
# Valid IPv4 octet values by digit count.
OCTET_RANGES_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Spanish DNI check letters, indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Credentials are permuted in chunks of this many characters, well within one round's hash output.
CREDENTIAL_CHUNK_SIZE = 64


class PiiFormat(NamedTuple):
    """A regex that finds candidate matches and the function that validates and replaces them."""

    kind: str
    pattern: str
    replace: Callable[[str, FeistelPermutation], str | None]


def card(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a card number, keeping its first (network) digit and a valid Luhn checksum."""
    digits = _extract_digits(text)
    if _compute_luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(
        digits[1:-1], permute, f"card {digits[0]}"
    )
    return _fill_template(text, payload + _compute_luhn_digit(payload))


def iban(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize an IBAN, keeping its country code, letter positions and a valid checksum."""
    normalized = text.replace(" ", "")
    country, account = normalized[:2], normalized[4:]
    if _compute_iban_check_digits(country, account) != normalized[2:4]:
        return None
    account = _permute_characters(account, permute, f"iban {country}")
    return _fill_template(
        text,
        country + _compute_iban_check_digits(country, account) + account,
        "[A-Z0-9]",
    )


def social_security(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a US Social Security number, keeping each field in its valid range."""
    parts = [int(part) for part in text.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, SSN_FIELD_RANGES)):
        return None
    return "{:03}-{:02}-{:04}".format(*permute.fields(parts, SSN_FIELD_RANGES, "ssn"))


def brazilian_tax_id(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a Brazilian CPF and recompute its two check digits."""
    digits = _extract_digits(text)
    if _append_cpf_check_digits(digits[:9]) != digits:
        return None
    return _fill_template(
        text, _append_cpf_check_digits(_permute_characters(digits[:9], permute, "cpf"))
    )


def spanish_id(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a Spanish DNI and recompute its check letter."""
    if DNI_LETTERS[int(text[:8]) % 23] != text[-1]:
        return None
    number = _permute_characters(text[:8], permute, "dni")
    return number + text[8:-1] + DNI_LETTERS[int(number) % 23]


def american_phone(text: str, permute: FeistelPermutation) -> str:
    """Pseudonymize a NANP phone number, preserving whether its area code and exchange are valid."""
    digits = _extract_digits(text)
    parts = [int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])]
    code_ranges = [
        PHONE_CODES if code in PHONE_CODES else range(PHONE_CODES.start)
        for code in parts[:2]
    ]
    number = "{:03}{:03}{:04}".format(
        *permute.fields(parts, [*code_ranges, range(10_000)], "phone")
    )
    return _fill_template(text, digits[:-10] + number)


def international_phone(text: str, permute: FeistelPermutation) -> str:
    """Pseudonymize a phone number, keeping the first three digits to preserve the country code."""
    digits = _extract_digits(text)
    permuted_digits = _permute_characters(digits[3:], permute, f"phone {digits[:3]}")
    return _fill_template(text, digits[:3] + permuted_digits)


def ip_address(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    parts = text.split(".")
    octets = [int(part) for part in parts]
    octet_ranges = [OCTET_RANGES_BY_WIDTH[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(
        map(str, permute.fields(octets, octet_ranges, f"ip {_get_format_mask(text)}"))
    )


def ipv6_address(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group and all zeros.

    This gives the compressed and expanded forms of an address the same pseudonym.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    tweak = f"ipv6 {text[:4].lower()}"
    return text[:4] + _permute_within_alphabets(
        text[4:], permute, tweak, "123456789", "abcdef"
    )


def email(text: str, permute: FeistelPermutation) -> str:
    """Permute the local part's ASCII letters and digits case-insensitively, keeping the domain."""
    local_part, domain = text.split("@")
    return f"{_permute_characters(local_part, permute, f'email {domain.lower()}')}@{domain}"


def credential(text: str, permute: FeistelPermutation) -> str:
    """Pseudonymize a password or token, keeping its identifying label or prefix and punctuation."""
    secret_start = re.match(
        f"{_CREDENTIAL_LABEL_PATTERN}|{_TOKEN_PREFIX_PATTERN}|{KEY_ID_PREFIX}", text
    ).end()
    chunks = (
        _permute_secret(
            text[offset : offset + CREDENTIAL_CHUNK_SIZE],
            permute,
            f"credential {offset - secret_start}",
        )
        for offset in range(secret_start, len(text), CREDENTIAL_CHUNK_SIZE)
    )
    return text[:secret_start] + "".join(chunks)


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds that reject matches inside a longer number or word.

    An ISO 8601 time suffix is allowed so that dates in timestamps still match.
    """
    return rf"(?<![0-9][.-])(?:{pattern})(?:(?=T[0-9]{{2}}:)|(?!\w|[.-][0-9]))"


_IBAN_PATTERN = "|".join(
    rf"{country}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for country, length in IBAN_LENGTHS.items()
)
_NANP_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}"
    r"|\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
)
# A credential follows either a label with "=" or ":", or a well-known service token prefix.
_CREDENTIAL_LABEL_PATTERN = (
    r"(?i:(?:access|api|auth|client|secret)[_-]?(?:key|secret|token)|passw(?:or)?d|secret|token)"
    r"""["']? ?[=:] ?["']?"""
)
_TOKEN_PREFIX_PATTERN = r"gh[pousr]_|sk-|sk_(?:live|test)_|xox[abp]-|Bearer "
KEY_ID_PREFIX = "AKIA"
_SECRET_CHAR_PATTERN = r"[\w!#$%*+./=?@^~-]"
# Require a digit near the start to distinguish secrets from words and variable names.
_DIGIT_LOOKAHEAD = rf"(?={_SECRET_CHAR_PATTERN}{{0,40}}\d)"
_CREDENTIAL_PATTERN = (
    rf"{_CREDENTIAL_LABEL_PATTERN}{_DIGIT_LOOKAHEAD}{_SECRET_CHAR_PATTERN}{{8,}}"
    rf"|(?:{_TOKEN_PREFIX_PATTERN}){_DIGIT_LOOKAHEAD}{_SECRET_CHAR_PATTERN}{{20,}}"
    rf"|{KEY_ID_PREFIX}[A-Z0-9]{{16}}(?!\w)"
)

# Patterns are matched in ASCII mode, in this order, at positions not preceded by a letter or digit.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?u:\w[\w.%+-]{0,63}+)@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}",
        email,
    ),
    PiiFormat("credential", _CREDENTIAL_PATTERN, credential),
    PiiFormat("iban", _with_number_boundaries(_IBAN_PATTERN), iban),
    PiiFormat(
        "card",
        _with_number_boundaries(
            r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        card,
    ),
    PiiFormat("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), social_security),
    PiiFormat(
        "national_id",
        _with_number_boundaries(r"\d{3}\.\d{3}\.\d{3}-\d\d"),
        brazilian_tax_id,
    ),
    PiiFormat("national_id", _with_number_boundaries(r"\d{8}-?[A-Z]"), spanish_id),
    PiiFormat(
        "ip_address", _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), ip_address
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(r"(?i:[23][0-9a-f]{3}(?:::?[0-9a-f]{1,4}){2,7}+)"),
        ipv6_address,
    ),
    PiiFormat("date", _with_number_boundaries(NUMERIC_DATE_PATTERN), numeric_date),
    PiiFormat("date", _with_number_boundaries(TEXTUAL_DATE_PATTERN), worded_date),
    PiiFormat("phone", _with_number_boundaries(_NANP_PHONE_PATTERN), american_phone),
    PiiFormat(
        "phone",
        _with_number_boundaries(r"\+[2-9](?:[ -]?\d){7,14}"),
        international_phone,
    ),
)


def _permute_characters(text: str, permute: FeistelPermutation, tweak: str) -> str:
    """Permute digits and ASCII letters, preserving character class and case."""
    tweak = f"{tweak} {_get_format_mask(text)}"
    return _permute_within_alphabets(
        text, permute, tweak, string.digits, string.ascii_lowercase
    )


def _permute_within_alphabets(
    text: str, permute: FeistelPermutation, tweak: str, digits: str, letters: str
) -> str:
    """Permute characters within ``digits`` and ``letters``, keeping case and other characters."""
    char_pattern = f"[{digits}{letters}{letters.upper()}]"
    chars = re.findall(char_pattern, text)
    alphabets = [digits if char.isdigit() else letters for char in chars]
    permuted = permute.fields([char.lower() for char in chars], alphabets, tweak)
    replacements = (
        new_char.upper() if char.isupper() else new_char
        for char, new_char in zip(chars, permuted)
    )
    return _fill_template(text, replacements, char_pattern)


def _permute_secret(text: str, permute: FeistelPermutation, tweak: str) -> str:
    """Permute a secret so that the output is hexadecimal if and only if the input is.

    This ensures the inverse permutation selects the same alphabet.
    """
    non_hex_pattern = re.compile("[g-zG-Z]")
    if not non_hex_pattern.search(text):
        return _permute_within_alphabets(
            text, permute, f"{tweak} {_get_format_mask(text)}", string.digits, "abcdef"
        )
    while True:
        text = _permute_characters(text, permute, tweak)
        if non_hex_pattern.search(text):
            return text


def _fill_template(
    template: str, characters: Iterable[str], char_pattern: str = "[0-9]"
) -> str:
    replacements = iter(characters)
    return re.sub(char_pattern, lambda _: next(replacements), template)


def _get_format_mask(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Za-z]", "a", text))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _compute_luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _append_cpf_check_digits(digits: str) -> str:
    for _ in range(2):
        total = sum(
            int(digit) * weight
            for weight, digit in enumerate(reversed(digits), start=2)
        )
        digits += str(-total % 11 % 10)
    return digits


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"
