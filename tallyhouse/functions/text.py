"""String cleaning and name normalization functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    decode,
    encode,
    is_valid_utf8,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    regexp_replace,
    rtrim,
    split,
    substring,
    try_element_at,
    when,
)

# Valid UTF-8 byte sequences (RFC 3629), matched against bytes decoded as Latin-1.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_UP_TO_INVALID_BYTE = rf"\G((?:{'|'.join(_UTF8_SEQUENCES)})*+)[\x80-\xFF]"


def repair_utf8(raw: Column, replacement: str = "^") -> Column:
    """Decode bytes as UTF-8, substituting ``replacement`` for each invalid byte.

    ``make_valid_utf8`` would collapse a truncated sequence into a single U+FFFD, indistinguishable from
    replacement characters already in the input. The regex is only evaluated for invalid values.
    """
    text = raw.cast("string")
    escaped_replacement = "".join(f"\\{chr(byte)}" for byte in replacement.encode())
    repaired = regexp_replace(
        decode(raw, "ISO-8859-1"), _UP_TO_INVALID_BYTE, f"$1{escaped_replacement}"
    )
    return when(is_valid_utf8(text), text).otherwise(
        encode(repaired, "ISO-8859-1").cast("string")
    )


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate a string to ``max_length`` code points, then strip trailing spaces."""
    return rtrim(substring(text, 1, max_length))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def join_non_empty(*parts: Column) -> Column:
    """Concatenate the non-empty parts with single spaces, returning null if there are none."""
    return non_empty(concat_ws(" ", *map(non_empty, parts)))


def split_characters(text: Column) -> Column:
    """Split a string into code points. An empty string yields an empty array."""
    return array_remove(split(text, ""), "")


def snake_case(name: Column) -> Column:
    """Convert to snake_case: prefix each uppercase letter with ``_``, lowercase, and strip leading underscores."""
    return ltrim(lower(regexp_replace(name, r"\p{javaUpperCase}", "_$0")), lit("_"))


def snake_case_name(name: str) -> str:
    """Convert a column name using the same rules as ``snake_case``."""
    translation_table = {
        ord(letter): f"_{letter}" for letter in filter(str.isupper, name)
    }
    return name.translate(translation_table).lower().lstrip("_")


def describe_code(code: Column, descriptions: Mapping[str, str]) -> Column:
    """Look up a code's description in a small static mapping, returning null for unknown codes."""
    lookup_map = map_from_arrays(
        lit(list(descriptions)), lit(list(descriptions.values()))
    )
    return try_element_at(lookup_map, code)
