"""String normalization for name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName

# The code points that have the Unicode property White_Space.
WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, preserving accents and internal whitespace."""
    return F.lower(trimmed(name))


def normalize_alphanumeric(name: ColumnOrName) -> Column:
    """Lowercase a name, replace each non-alphanumeric character with a space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", " "))
