"""Column expressions for splitting and joining unquoted, comma-separated text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim U+0000 through U+0020. Non-breaking spaces are preserved as part of the label.
_LABEL_PADDING = "".join(map(chr, range(0x21)))


def strip_trailing_commas(line: Column) -> Column:
    """Remove trailing empty fields from a line."""
    return F.rtrim(line, F.lit(","))


def fields(line: Column) -> Column:
    """Split a line into fields, treating quotes as literal characters and dropping trailing empty fields."""
    return F.split(strip_trailing_commas(line), ",")


def field(line: Column, index: int) -> Column:
    """Extract the field at zero-based ``index`` without splitting the whole line. The field must exist."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def fields_after_key(line: Column) -> Column:
    """Return all fields except the first."""
    return F.slice(fields(line), 2, F.octet_length(line))


def trim_label(label: Column) -> Column:
    """Trim leading and trailing spaces and control characters from a genre label."""
    return F.btrim(label, F.lit(_LABEL_PADDING))


def join_with_commas(values: Column) -> Column:
    """Join an array into a comma-separated string."""
    return F.array_join(values.cast("array<string>"), ",")


def delimited_line(*values: Column) -> Column:
    """Format values as an unquoted CSV line. Nulls are written as ``null`` to preserve field positions."""
    return F.concat_ws(
        ",", *(F.coalesce(value.cast("string"), F.lit("null")) for value in values)
    )


def rule_label(antecedent: Column, consequent: Column) -> Column:
    """Format an association rule as ``a->b``."""
    return F.concat_ws("->", antecedent.cast("string"), consequent.cast("string"))
