"""Merchant name normalization for statement descriptors."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from hearthbook.functions.text import lower_case

# Codes that common payment processors prepend to the merchant name, followed by an asterisk.
KNOWN_PROCESSORS = ("iz", "pay", "paypal", "pp", "sp", "sq", "sumup", "tst", "zettle")

# Affixes to strip from a name: "CODE *" prefixes, "trading as ..." aliases and store numbers.
_PREFIX_PATTERN = r"(?i)\A\s*([a-z]{2,8}) ?\*"
_ALIAS_PATTERN = r"(?s)[\s,]+(?:trading as|t/a|d/?b/?a)\s.*"
_STORE_NUMBER_PATTERN = r"\s#\s?[0-9]+\W*\z"

_ACCENT_PATTERN = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"


def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase Latin, Greek and Cyrillic letters to their base letters."""
    letters = filter(str.islower, map(chr, range(0x00C0, 0x2000)))
    stripped = {
        c: re.sub(_ACCENT_PATTERN, "", unicodedata.normalize("NFD", c)) for c in letters
    }
    return {
        letter: base
        for letter, base in stripped.items()
        if len(base) == 1 and base != letter
    }


_ACCENT_MAP = _build_accent_map()


def extract_star_prefix(merchant: Column | str) -> Column:
    """Return the lowercased prefix before an asterisk, or an empty string if there is none.

    The prefix is a processor code in "SQ *CAFE", but the merchant name in "CABCO *TRIP".
    """
    return lower_case(regexp_extract(merchant, _PREFIX_PATTERN, 1))


def normalize_merchant_name(
    merchant: Column | str, via_processor: Column | None = None
) -> Column:
    """Extract the merchant name as lowercase words without accents or punctuation.

    The prefix from ``extract_star_prefix`` is removed where ``via_processor`` is true, which by
    default is when the prefix is in ``KNOWN_PROCESSORS``.
    """
    if via_processor is None:
        via_processor = extract_star_prefix(merchant).isin(*KNOWN_PROCESSORS)
    text = lower_case(merchant)
    folded = translate(text, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    is_ascii = octet_length(merchant) == length(merchant)
    unaccented = when(is_ascii, text).otherwise(
        regexp_replace(folded, _ACCENT_PATTERN, "")
    )
    unprefixed = when(
        via_processor, regexp_replace(unaccented, _PREFIX_PATTERN, "")
    ).otherwise(unaccented)
    name = regexp_replace(unprefixed, f"{_ALIAS_PATTERN}|{_STORE_NUMBER_PATTERN}", "")
    return trim(regexp_replace(name, r"[^\p{L}\p{M}\p{N}]+", " "))


def extract_business_type(name: Column | str) -> Column:
    """Return the last word of a normalized name, which usually indicates the business type."""
    return substring_index(name, " ", -1)
