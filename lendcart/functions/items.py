"""Parse basket text into item arrays, and format itemsets and rules as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line formats for the basket report.
ITEMSET_FORMAT = "[%s]\t%d"
RULE_FORMATS = {
    "tab": "[%s]\t[%s]\t%.2f",
    "arrow": "[%s] => [%s] \t %.2f ",
}


def split_line(line: Column) -> Column:
    """Split a line on single spaces, dropping only trailing empty tokens.

    An empty line yields ``['']``; a line of only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    tokens = F.when((trimmed != "") | (line == ""), F.split(trimmed, " "))
    return F.coalesce(tokens, F.array())


def distinct_items(line: Column) -> Column:
    """Return the distinct non-empty tokens of a space-delimited line."""
    return F.array_except(F.split(F.coalesce(line, F.lit("")), " "), F.array(F.lit("")))


def format_itemset(items: Column | str, separator: str = " ") -> Column:
    """Join the items into a string, sorted by code point."""
    return F.array_join(F.sort_array(items), separator)


def format_itemset_line(items: Column | str, freq: Column | str) -> Column:
    """Format an itemset and its frequency as a report line, e.g. ``[a, b]<TAB>4``."""
    return F.format_string(ITEMSET_FORMAT, format_itemset(items, ", "), freq)


def format_rule_line(
    antecedent: Column | str,
    consequent: Column | str,
    confidence: Column | str,
    style: str,
) -> Column:
    """Format a rule using one of ``RULE_FORMATS``. Confidence rounds half up (0.625 to 0.63)."""
    if style not in RULE_FORMATS:
        raise ValueError(
            f"Unknown rule style {style!r}; choose from {sorted(RULE_FORMATS)}."
        )
    return F.format_string(
        RULE_FORMATS[style], format_itemset(antecedent, ", "), consequent, confidence
    )
