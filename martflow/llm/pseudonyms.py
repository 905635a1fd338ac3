"""Format-preserving pseudonymization of PII in free text, using native Spark expressions.

A value is parsed into an array of symbols, each with its own radix: the digits of a card, the octets of an IP address,
the day number of a date. A keyed Feistel network permutes that array, and the result is written in the original format.
A pseudonym is therefore a valid value of the same kind, equal values get equal pseudonyms across documents without a
lookup table or shuffle, distinct values never collide, and anyone with the secret can reverse the mapping.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.expressions import evaluate_once

FEISTEL_ROUNDS = 10

_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    rf"{_MONTHS} [1-9]\d?, \d{{4}}": "MMMM d, yyyy",
    rf"[1-9]\d? {_MONTHS} \d{{4}}": "d MMMM yyyy",
}
# The 73,049 days from 1900 to 2099, encoded as two mixed-radix symbols.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# A match must not be part of a longer word or number, such as a decimal or a version.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d[.-])"
_RIGHT_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z0-9]|[.-]\d)"

Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``rewrite`` takes a ``pattern`` match and the permutation; it returns null for invalid matches."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def pseudonymize_text(text: Column, secret: str, restore: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and ``kinds``, the PII kind of each replaced value.

    Supports card numbers and IBANs with valid check digits, social security and phone numbers, IPv4 addresses, calendar
    dates from 1900 to 2099, email addresses and access keys. Matches that fail validation are left unchanged. A null
    text stays null. With ``restore``, pseudonyms are mapped back to the original values.

    A digest of ``secret`` appears in the query plan, so Spark's logs are as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pii_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS)}){_RIGHT_BOUNDARY}"

    def build_replacement(value: Column) -> Column:
        def apply_format(fmt: _PiiFormat) -> Column:
            def permute(symbols: Column, radices: Column) -> Column:
                return feistel_permute(symbols, radices, f"{key}:{fmt.kind}", restore)

            new_value = fmt.rewrite(value, permute)
            return F.struct(
                F.lit(fmt.kind).alias("kind"),
                new_value.alias("new"),
                value.alias("old"),
            )

        return F.coalesce(
            *(
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), apply_format(fmt))
                for fmt in _PII_FORMATS
            )
        )

    def apply_replacements(replacements: Column) -> Column:
        def append_replacement(segment: Column, replacement: Column) -> Column:
            return F.concat(
                segment, F.coalesce(replacement["new"], replacement["old"], F.lit(""))
            )

        rewritten = F.array_join(
            F.zip_with(F.split(text, pii_pattern), replacements, append_replacement), ""
        )
        kinds = F.filter(
            replacements, lambda replacement: replacement["new"].isNotNull()
        )["kind"]
        return F.struct(
            F.when(F.size(replacements) > 0, rewritten).otherwise(text).alias("text"),
            kinds.alias("kinds"),
        )

    # Prefilter: every PII value contains one of these, and checking for them is much cheaper than the full regex.
    may_match = text.rlike("[0-9@_]") | text.contains("AKIA") | text.contains("ASIA")
    matches = F.when(may_match, F.regexp_extract_all(text, F.lit(pii_pattern), 0))
    return evaluate_once(
        F.transform(
            F.coalesce(matches, F.array().cast("array<string>")), build_replacement
        ),
        apply_replacements,
    )


def pseudonym_report(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``(doc_id, text, n_replaced, kinds)`` for every row, including duplicates. Other columns are ignored."""
    rewritten = docs.select(
        "doc_id",
        F.inline(F.array(pseudonymize_text(F.col("text").cast("string"), secret))),
    )
    return rewritten.select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), "kinds"
    )


def pseudonymize_documents(
    docs: DataFrame, secret: str, restore: bool = False
) -> DataFrame:
    """Pseudonymize ``text`` in each row independently. Other columns are unchanged, regardless of their names."""
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text").cast("string"), secret, restore)["text"]
    )


def feistel_permute(
    symbols: Column, radices: Column, key: str, inverse: bool = False
) -> Column:
    """Apply a keyed permutation over all arrays whose symbols are less than the corresponding ``radices``.

    The Feistel halves are the even and odd positions. Rounds alternate between them, shifting one half by a SHA-256
    digest of the key and the other half.
    """
    rounds = range(FEISTEL_ROUNDS - 1, -1, -1) if inverse else range(FEISTEL_ROUNDS)

    def run_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_half(other_half: Column) -> Column:
                def shift_symbol(symbol: Column, position: Column) -> Column:
                    digest = F.sha2(
                        F.concat_ws(
                            ":",
                            F.lit(key),
                            round_index,
                            F.size(state),
                            position,
                            other_half,
                        ),
                        256,
                    )
                    amount = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                    shifted = F.pmod(
                        symbol - amount if inverse else symbol + amount,
                        F.get(radices, position),
                    )
                    return F.when((position + round_index) % 2 == 0, shifted).otherwise(
                        symbol
                    )

                return F.transform(state, shift_symbol)

            fixed_half = F.filter(
                state, lambda _, position: (position + round_index) % 2 == 1
            )
            return evaluate_once(
                F.array_join(fixed_half.cast("array<string>"), ","), shift_half
            )

        return F.aggregate(
            F.lit(list(rounds)), symbols.cast("array<long>"), apply_round
        ).cast("array<int>")

    return evaluate_once(radices, run_rounds)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` with ``digits``, preserving all other characters."""
    return F.array_join(
        F.zip_with(
            F.split(value, r"\d"),
            digits,
            lambda sep, digit: F.concat_ws("", sep, digit),
        ),
        "",
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return F.pmod(
        F.aggregate(
            F.transform(F.reverse(payload), weight_digit),
            F.lit(0),
            lambda acc, x: acc - x,
        ),
        10,
    )


def _rewrite_card(value: Column, permute: Permute) -> Column:
    def rewrite(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        permuted = permute(payload, F.array_repeat(F.lit(10), F.size(payload)))
        new_digits = evaluate_once(
            permuted,
            lambda new_payload: F.concat(
                new_payload, F.array(_luhn_check_digit(new_payload))
            ),
        )
        return F.when(
            _luhn_check_digit(payload) == F.element_at(digits, -1),
            _replace_digits(value, new_digits),
        )

    return evaluate_once(_extract_digits(value), rewrite)


def _rewrite_iban(value: Column, permute: Permute) -> Column:
    """Permute the account digits and recompute the check digits, preserving the country code and any letters."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def update_mod97(acc: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\S"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(characters, F.lit(0), update_mod97),
            account,
        )

    permuted = evaluate_once(
        _extract_digits(account),
        lambda digits: permute(digits, F.array_repeat(F.lit(10), F.size(digits))),
    )
    return F.when(
        build_iban(account) == value,
        evaluate_once(_replace_digits(account, permuted), build_iban),
    )


def _rewrite_phone(value: Column, permute: Permute) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without its country code."""

    def rewrite(digits: Column) -> Column:
        national_length = F.least(F.size(digits), F.lit(10))
        permuted = permute(
            F.slice(digits, -national_length, national_length),
            F.array_repeat(F.lit(10), national_length),
        )
        new_digits = F.concat(
            F.slice(digits, 1, F.size(digits) - national_length), permuted
        )
        return F.when(F.size(digits) >= 8, _replace_digits(value, new_digits))

    return evaluate_once(_extract_digits(value), rewrite)


def _rewrite_ssn(value: Column, permute: Permute) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 excluding 666, group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    ranks = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, evaluate_once(permute(ranks, F.lit([898, 99, 9999])), format_ssn)
    )


def _rewrite_ip_address(value: Column, permute: Permute) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        permuted = permute(
            F.zip_with(octets, lower_bounds, lambda octet, base: octet - base), radices
        )
        new_octets = F.zip_with(
            permuted, lower_bounds, lambda rank, base: (rank + base).cast("string")
        )
        padded = F.zip_with(
            new_octets,
            F.split(value, r"\."),
            lambda octet, old: F.lpad(octet, F.length(old), "0"),
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(padded, "."))

    return evaluate_once(F.split(value, r"\.").cast("array<int>"), rewrite)


def _rewrite_date(value: Column, permute: Permute) -> Column:
    def with_matching_format(func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{pattern}$"), func(fmt))
                for pattern, fmt in _DATE_LAYOUTS.items()
            )
        )

    def rewrite(day: Column) -> Column:
        high_radix, low_radix = _DAY_RADICES
        permuted = permute(
            F.array(F.floor(day / low_radix), day % low_radix),
            F.lit(list(_DAY_RADICES)),
        )
        new_date = evaluate_once(
            permuted,
            lambda symbols: F.date_add(
                F.lit(_FIRST_DAY), symbols[0] * low_radix + symbols[1]
            ),
        )
        formatted = evaluate_once(
            new_date,
            lambda date_col: with_matching_format(
                lambda fmt: F.date_format(date_col, fmt)
            ),
        )
        return F.when(day.between(0, high_radix * low_radix - 1), formatted)

    return evaluate_once(
        F.datediff(
            with_matching_format(lambda fmt: F.try_to_date(value, fmt)),
            F.lit(_FIRST_DAY),
        ),
        rewrite,
    )


def _make_character_rewriter(
    pattern: str, *alphabets: str
) -> Callable[[Column, Permute], Column]:
    """Build a rewriter that permutes each character in capture group 2 of ``pattern`` within its alphabet and case."""

    def get_alphabet(character: Column) -> Column:
        def add_branch(fallback: Column, alphabet: str) -> Column:
            return F.when(
                F.contains(F.lit(alphabet), character), F.lit(alphabet)
            ).otherwise(fallback)

        return reduce(
            add_branch,
            dict.fromkeys([*alphabets, *map(str.upper, alphabets)]),
            character,
        )

    def rewrite(value: Column, permute: Permute) -> Column:
        prefix, sensitive_part, suffix = (
            F.regexp_extract(value, pattern, group) for group in (1, 2, 3)
        )
        characters = F.regexp_extract_all(sensitive_part, F.lit("."), 0)

        def permute_characters(char_alphabets: Column) -> Column:
            ranks = F.zip_with(
                characters,
                char_alphabets,
                lambda character, alphabet: F.position(character, alphabet) - 1,
            )
            permuted = permute(
                ranks, F.transform(char_alphabets, lambda alphabet: F.length(alphabet))
            )
            new_characters = F.zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, rank: F.substring(alphabet, rank + 1, 1),
            )
            return F.array_join(new_characters, "")

        return F.concat(
            prefix,
            evaluate_once(F.transform(characters, get_alphabet), permute_characters),
            suffix,
        )

    return rewrite


# In order of precedence. No pattern distinguishes between characters that pseudonymization may interchange.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
        _make_character_rewriter(
            r"^()(.*)(\.[^.]*)$",
            string.digits,
            string.ascii_lowercase,
            "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
        ),
    ),
    _PiiFormat(
        "access_key",
        r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}",
        _make_character_rewriter(
            r"^(.{4})(.*)()$", string.digits, string.ascii_lowercase
        ),
    ),
    _PiiFormat(
        "hex_secret",
        r"[0-9A-Fa-f]{32,128}+",
        _make_character_rewriter(r"^()(.*)()$", string.digits, "abcdef"),
    ),
    _PiiFormat(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _rewrite_iban
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _rewrite_card,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _PiiFormat("date", "|".join(_DATE_LAYOUTS), _rewrite_date),
    _PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
    _PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]\d{1,10}){1,5}|\+\d{8,15}",
        _rewrite_phone,
    ),
)
