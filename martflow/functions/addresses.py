"""Recognizing the parts of Indonesian street addresses, such as ``Ruko Biru, Jl. Mawar No. 5, Blok A, RT 03/RW 07``.

An address is first tidied, then cut around its street. The street and the number are read from the cut, and all other
parts from the rest, which is mostly empty. A part that the address lacks is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.functions.text import MISSING_TOKENS

# Direction words that are not place names: to, towards, turn, left, right, straight on, enter, near, beside, ...
DIRECTION_WORDS = (
    "ke",
    "arah",
    "belok",
    "kiri",
    "kanan",
    "lurus",
    "terus",
    "masuk",
    "dekat",
    "sebelah",
    "samping",
    "belakang",
    "depan",
    "seberang",
)
# Landmarks used in directions, which can also appear in street names: door, fence.
LANDMARK_WORDS = ("pintu", "pagar")
# Placeholders entered in required fields, in addition to MISSING_TOKENS: none, none yet, don't know, empty, ...
PLACEHOLDERS = ("tidak ada", "belum ada", "tidak tahu", "kosong", "unknown", "tba")

_DIRECTION = rf"(?:{'|'.join(DIRECTION_WORDS)})\b"
_NUMBER_PREFIX = r"(?:nomor|nomer|nmr|no)\.?:? ?(?=[0-9])"
_NUMBER = r"[0-9]++(?:-?[a-z])?(?:[-/][0-9]++[a-z]?)*+(?![\p{L}\p{N}])"
_UNIT_CODE = (
    r"(?:[a-z]{1,3}-?[0-9]*+|[0-9]++[a-z]?)(?:[-/\\][0-9]++[a-z]?)*+(?![\p{L}\p{N}])"
)

# Unit components from largest to smallest, keyed by canonical spelling.
_UNIT_PATTERNS = {
    "Blok": rf"\b(?:blok|blk)\b\.? ?({_UNIT_CODE})",
    "Kavling": rf"\b(?:kavling|kaveling|kav)\b\.? ?({_UNIT_CODE})",
    "Lantai": r"\b(?:lantai|lt)\.? ?([0-9]++|dasar|atas|bawah)\b",
    "Unit": rf"\bunit\b\.? ?({_UNIT_CODE})",
}
_WARD = r"\brt\.? ?0*([0-9]++)(?:[ /,]*+rw\.? ?| ?/ ?)0*([0-9]++)"
_KILOMETRE = r"\b(?:kilometer|km)\.? ?([0-9]++(?:[.,][0-9]++)?)"

_KEYWORD = r"(?:blok|blk|kavling|kaveling|kav|lantai|lt|unit|rt|jalan|jln|jl|gang|gg|kilometer|km|nomor|no)(?!\p{L})"
_NAME_TERMINATOR = rf"(?:{_NUMBER_PREFIX}|{_KEYWORD}|{_DIRECTION})"
_BARE_NUMBER = rf"{_NUMBER}(?= ?,| {_NAME_TERMINATOR}|\z)(?![ ,]++{_NUMBER_PREFIX})"
_NAME = rf"[^ ,]++(?: (?!{_NAME_TERMINATOR}|{_BARE_NUMBER})[^ ,]++)*+"
# "Jalan" also means "to walk" and "gang" any alley, so they are not street prefixes when used in directions: spelled
# out after a direction word, or before one unless a house number follows, as in "Jl. Belakang Pasar No. 5".
_DIRECTION_PHRASE = rf"\.? ?(?:{_DIRECTION}|kaki\b)(?!(?: {_NAME})? {_NUMBER_PREFIX})"
_NOT_DIRECTION_PHRASE = rf"(?<!\b{_DIRECTION} (?:jalan|gang))(?!{_DIRECTION_PHRASE})"
_STREET_PREFIX = rf"(?:\b(?:jalan|jln|jl|gg)|^gang)\b{_NOT_DIRECTION_PHRASE}"
_ALLEY = rf"\b(?:gg|gang)\b{_NOT_DIRECTION_PHRASE}\.?+ ?+({_NAME})"
# Components that can appear between a street and its house number.
_ADDRESS_PART = "|".join([_KILOMETRE, _ALLEY, _WARD, *_UNIT_PATTERNS.values()])
_NUMBER_AFTER_PART = rf"(?:{_ADDRESS_PART})[ ,]++{_NUMBER_PREFIX}({_NUMBER})"
_HOUSE_NUMBER = rf"(?:[ ,]++{_NUMBER_PREFIX}| (?={_BARE_NUMBER}))({_NUMBER})"
_STREET_SPLIT_PATTERN = rf"(?is)^(.*?)({_STREET_PREFIX})\.?+ ?+(?!{_NUMBER_PREFIX})({_NAME}|\z)(?:{_HOUSE_NUMBER})?"
_BUILDING = rf"(?:^|(?<=, ))((?:ruko|gedung|menara|wisma|mall?|plaza|kompleks?|perumahan) {_NAME})"


def normalize_address(address: Column | str) -> Column:
    """Join the address into one line, collapse whitespace and remove double quotes."""
    single_line = F.regexp_replace(column(address), r"\r?\n", ", ")
    return F.btrim(F.regexp_replace(single_line, r'[\s"]++', " "), F.lit(" ,"))


def is_placeholder(text: Column) -> Column:
    """Check whether a normalized address or street name has no letters or is a known placeholder, ignoring case."""
    return ~text.rlike(r"\p{L}") | F.lower(text).isin(
        *PLACEHOLDERS, *(token.lower() for token in MISSING_TOKENS)
    )


def has_placeholder_street(parts: Column) -> Column:
    """Check whether the street name is a placeholder, as in ``Jl. N/A``. Numbered streets are valid."""
    return F.coalesce(
        is_placeholder(F.get(parts, 2)) & ~F.get(parts, 2).rlike("^[1-9][0-9]*$"),
        F.lit(False),
    )


def contains_directions(address: Column) -> Column:
    """Check whether a normalized address contains a direction or landmark word."""
    return address.rlike(rf"(?i)\b(?:{'|'.join(DIRECTION_WORDS + LANDMARK_WORDS)})\b")


def split_around_street(address: Column) -> Column:
    """Split a normalized address around its first street.

    Returns ``[leading text, street type, name, number, trailing text]``, or ``[address]`` if no street is found.
    """
    return F.split(
        F.regexp_replace(address, _STREET_SPLIT_PATTERN, "$1\t$2\t$3\t$4\t"), "\t"
    )


def address_remainder(parts: Column) -> Column:
    """Return the address without its street and house number."""
    return F.concat_ws("", F.get(parts, 0), F.get(parts, 4))


def street(parts: Column) -> Column:
    """The street, as ``Jalan Mawar Raya`` or ``Gang Melati III``."""
    return F.concat(
        F.when(F.get(parts, 1).ilike("g%"), "Gang ").otherwise("Jalan "),
        _capitalize_name(F.get(parts, 2)),
    )


def house_number(parts: Column) -> Column:
    """Extract the house number, e.g. ``5``, ``12A`` or ``7-9``.

    The number can follow either the street or another component, as in ``Gg. V No. 5``.
    """
    last_group = len(re.findall(r"\((?!\?)", _NUMBER_AFTER_PART))
    number = F.coalesce(
        _null_if_empty(F.get(parts, 3)),
        _extract_group(F.get(parts, 4), _NUMBER_AFTER_PART, last_group),
    )
    return F.upper(F.regexp_replace(number, "^0+(?=[0-9])|-(?![0-9])", ""))


def extract_kilometre(parts: Column) -> Column:
    """Extract the kilometre marker, e.g. ``Km 12.5``."""
    return F.concat(
        F.lit("Km "), F.translate(_extract_group(F.get(parts, 4), _KILOMETRE), ",", ".")
    )


def extract_alley(parts: Column) -> Column:
    """Extract the alley that follows the street, e.g. ``Gang V``."""
    return _capitalize_name(
        F.concat(F.lit("Gang "), _extract_group(F.get(parts, 4), _ALLEY))
    )


def extract_unit(remainder: Column) -> Column:
    """Extract the block, lot, floor and unit, e.g. ``Blok A, Lantai 2``."""

    def format_component(label: str, pattern: str) -> Column:
        code = F.translate(_extract_group(remainder, pattern), "\\", "/")
        return F.concat(
            F.lit(f"{label} "), F.initcap(code) if label == "Lantai" else F.upper(code)
        )

    return _null_if_empty(
        F.concat_ws(
            ", ",
            *(
                format_component(label, pattern)
                for label, pattern in _UNIT_PATTERNS.items()
            ),
        )
    )


def extract_building(remainder: Column) -> Column:
    """Extract the shophouse, tower, mall or estate name, e.g. ``Ruko Biru``."""
    return _capitalize_name(_extract_group(remainder, _BUILDING))


def extract_ward(remainder: Column) -> Column:
    """Extract the neighbourhood (RT) and community (RW) units, e.g. ``RT 3/RW 7``."""
    return F.regexp_replace(
        _extract_group(remainder, _WARD, 0), f"(?i){_WARD}", "RT $1/RW $2"
    )


def remarks(remainder: Column) -> Column:
    """Return all text left after removing the recognized components, typically directions."""
    component_pattern = "|".join([_BUILDING, _NUMBER_AFTER_PART, _ADDRESS_PART])
    unparsed = F.regexp_replace(remainder, f"(?i){component_pattern}", "")
    return _null_if_empty(F.btrim(unparsed, F.lit(" ,.-/\\")))


def _capitalize_name(name: Column) -> Column:
    """Title-case a name, uppercasing any trailing Roman numeral (used to number side streets)."""
    numeral = F.regexp_extract(name, r"(?i) [ivx]++\z", 0)
    return F.concat(
        F.initcap(F.left(name, F.length(name) - F.length(numeral))), F.upper(numeral)
    )


def _extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    return _null_if_empty(F.regexp_extract(text, f"(?i){pattern}", group))


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
