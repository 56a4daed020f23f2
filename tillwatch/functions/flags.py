"""Format and parse the `rule_flags` string of a checked transaction.

Flags are separated by `; `. Violations have the form `RULE_VIOLATION:NAME (details)`. Informational
flags start with `INFO:` or `INVALID_`: they mark a row as *flagged*, but not as *triggered*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import ColumnOrName
from tillwatch.functions.text import null_if_empty, trimmed

# The stored flag format, and the two regexes that extract rule names from it.
SEPARATOR = "; "
VIOLATION_PREFIX = "RULE_VIOLATION:"
VIOLATION_NAME_PATTERN = "([^(;]+)"
RULE_TYPE_PATTERN = "([A-Z_]+)"


def format_violation(name: str, details: Column) -> Column:
    """Format a violation for storage in `rule_flags`."""
    return F.concat(F.lit(f"{VIOLATION_PREFIX}{name} ("), details, F.lit(")"))


def is_flagged(flags: ColumnOrName = "rule_flags") -> Column:
    """Return whether the row has any flag, including informational ones."""
    return F.coalesce(flags, F.lit("")) != ""


def extract_violation_names(flags: ColumnOrName = "rule_flags") -> Column:
    """Extract the untrimmed violation names in order of appearance."""
    return F.regexp_extract_all(flags, F.lit(VIOLATION_PREFIX + VIOLATION_NAME_PATTERN))


def violations(flags: ColumnOrName = "rule_flags") -> Column:
    """Return the trimmed violation names, preserving duplicates."""
    return F.transform(extract_violation_names(flags), trimmed)


def extract_rule_types(flags: ColumnOrName = "rule_flags") -> Column:
    """Extract the rule types used in charts: each name's leading capitals and underscores."""
    return F.regexp_extract_all(flags, F.lit(VIOLATION_PREFIX + RULE_TYPE_PATTERN))


def rule_type(raw_violation: ColumnOrName) -> Column:
    """Return the rule type of a single violation, or null if it has none."""
    return null_if_empty(F.regexp_extract(raw_violation, rf"\A{RULE_TYPE_PATTERN}", 1))
