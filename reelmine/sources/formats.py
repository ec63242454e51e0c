"""Parsers for the raw input line formats.

Each parser takes a DataFrame of lines, preserves its columns, and adds the typed fields and a ``reason``:

* null for a well-formed line; the typed fields are meaningful only in this case,
* ``empty`` for a line without fields,
* ``field_count`` for a line with the wrong number of fields,
* ``bad_value`` for any other error.

Parsers never raise on malformed input, and all support streaming DataFrames.
"""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.dates import is_valid_epoch_seconds
from reelmine.functions.text import (
    field,
    fields,
    fields_after_key,
    trim_label,
    strip_trailing_commas,
)
from reelmine.functions.vectors import is_finite_vector

# Regex patterns for field values. The quantifiers are possessive, so a line of any length is matched
# in linear time and constant stack space.
_INTEGER = r"[+-]?+[0-9]{1,18}+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = rf"[ \t]*+{_DECIMAL}[ \t]*+"
_SCORE = rf"[ \t]*+(?:{_DECIMAL}|NaN)[ \t]*+"
_ANY_TEXT = r"[^,]*+"

_RATING_FIELDS = {
    "user_id": r"[^,]++",
    "movie_id": _INTEGER,
    "rating": _NUMBER,
    "ts": _INTEGER,
}


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed without errors."""
    return parsed.filter(F.col("reason").isNull())


def _rejection_reason(
    is_valid: Column, is_empty: Column, wrong_field_count: Column
) -> Column:
    return (
        F.when(is_valid, None)
        .when(is_empty, "empty")
        .when(wrong_field_count, "field_count")
        .otherwise("bad_value")
    )


def _csv_rejection_reason(
    is_valid: Column, min_fields: int = 1, max_fields: float = math.inf
) -> Column:
    line = F.col("line")
    wrong_field_count = ~F.size(fields(line)).between(min_fields, max_fields)
    return _rejection_reason(
        is_valid, strip_trailing_commas(line) == "", wrong_field_count
    )


def _matches(pattern: str) -> Column:
    return strip_trailing_commas(F.col("line")).rlike(rf"\A{pattern}")


def parse_ratings(
    lines: DataFrame, checked: Collection[str] = tuple(_RATING_FIELDS)
) -> DataFrame:
    """``user,movie,rating,seconds`` as ``user_id, movie_id, rating, ts``. Further fields are ignored.

    A job that uses only some of the fields names them in ``checked``, and so keeps the lines whose
    faults lie elsewhere.
    """
    min_fields = 1 + max(list(_RATING_FIELDS).index(name) for name in checked)
    patterns = [
        pattern if name in checked else _ANY_TEXT
        for name, pattern in _RATING_FIELDS.items()
    ]
    is_valid = _matches(",".join(patterns[:min_fields]) + r"(?:,|\z)")
    if "rating" in checked:
        is_valid &= F.abs("rating") < math.inf
    if "ts" in checked:
        is_valid &= is_valid_epoch_seconds(F.col("ts"))

    line = F.col("line")
    typed_columns = {
        "user_id": field(line, 0),
        "movie_id": field(line, 1).try_cast("bigint"),
        "rating": field(line, 2).try_cast("double"),
        "ts": field(line, 3).try_cast("bigint"),
    }
    return lines.withColumns(typed_columns).withColumn(
        "reason", _csv_rejection_reason(is_valid, min_fields=min_fields)
    )


def catalog_lines(
    genres: DataFrame | None = None, titles: DataFrame | None = None
) -> DataFrame:
    """Union the lines of a genres file, a titles file or both, tagging each with its ``kind``."""
    sources = {"genres": genres, "titles": titles}
    tagged_dfs = [
        lines.withColumn("kind", F.lit(kind))
        for kind, lines in sources.items()
        if lines is not None
    ]
    if not tagged_dfs:
        raise ValueError("give a genres file, a titles file or both")
    return reduce(DataFrame.unionByName, tagged_dfs)


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse lines whose ``kind`` is ``genres`` or ``titles`` into ``movie_id, genres, title``.

    A genres line is ``movie,label,label,...``. A titles line is ``movie,title``, where the title
    preserves embedded commas, quotes and whitespace. The column that does not apply to a line is null.
    """
    line, kind = F.col("line"), F.col("kind")
    title = F.substr(strip_trailing_commas(line), F.instr(line, ",") + 1)
    typed_columns = {
        "movie_id": field(line, 0).try_cast("bigint"),
        "genres": F.when(
            kind == "genres", F.transform(fields_after_key(line), trim_label)
        ),
        "title": F.when(kind == "titles", title),
    }
    is_valid = kind.isin("genres", "titles") & _matches(f"{_INTEGER},")
    return lines.withColumns(typed_columns).withColumn(
        "reason", _csv_rejection_reason(is_valid, min_fields=2)
    )


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse ``user,score,score,...`` into ``user_id, scores``. Each score must be a finite number or ``NaN``."""
    line = F.col("line")
    typed_columns = {
        "user_id": field(line, 0),
        "scores": fields_after_key(line).try_cast("array<double>"),
    }
    has_overflow = F.arrays_overlap("scores", F.lit([math.inf, -math.inf]))
    is_valid = _matches(rf"(?!\z){_ANY_TEXT}(?:,{_SCORE})*+\z") & ~has_overflow
    return lines.withColumns(typed_columns).withColumn(
        "reason", _csv_rejection_reason(is_valid)
    )


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Parse ``basket,movie,movie,...`` into ``basket_id, movie_ids``, preserving order and duplicates."""
    line = F.col("line")
    typed_columns = {
        "basket_id": field(line, 0),
        "movie_ids": fields_after_key(line).try_cast("array<bigint>"),
    }
    is_valid = _matches(rf"(?!\z){_ANY_TEXT}(?:,{_INTEGER})*+\z")
    return lines.withColumns(typed_columns).withColumn(
        "reason", _csv_rejection_reason(is_valid)
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``src dst`` pairs delimited by one or more spaces or tabs. Extra fields are ignored."""
    line = F.col("line")
    normalized = F.trim(F.replace(line, F.lit("\t"), F.lit(" ")))
    remainder = F.ltrim(F.substr(normalized, F.instr(normalized, " ")))
    typed_columns = {
        "src": F.substring_index(normalized, " ", 1).try_cast("bigint"),
        "dst": F.substring_index(remainder, " ", 1).try_cast("bigint"),
    }
    is_valid = line.rlike(rf"\A[ \t]*+{_INTEGER}[ \t]++{_INTEGER}(?:[ \t]|\z)")
    return lines.withColumns(
        {
            **typed_columns,
            "reason": _rejection_reason(
                is_valid, normalized == "", ~normalized.contains(" ")
            ),
        }
    )


def parse_points(lines: DataFrame, dimensions: int) -> DataFrame:
    """Parse ``x1,...,xd`` into ``features``. Lines of the wrong dimension are rejected, never padded or truncated."""
    is_valid = _matches(rf"{_NUMBER}(?:,{_NUMBER})*+\z") & is_finite_vector(
        F.col("features"), dimensions
    )
    return lines.withColumn(
        "features", fields(F.col("line")).try_cast("array<double>")
    ).withColumn("reason", _csv_rejection_reason(is_valid, dimensions, dimensions))


def infer_field_count(lines: DataFrame) -> int:
    """Return the most common field count among non-empty lines, choosing the largest in a tie."""
    line = F.col("line")
    by_field_count = lines.filter(strip_trailing_commas(line) != "").groupBy(
        F.size(fields(line)).alias("width")
    )
    most_common = (
        by_field_count.count().orderBy(F.desc("count"), F.desc("width")).first()
    )
    if most_common is None:
        raise ValueError("cannot tell the dimension of a file without lines")
    return most_common.width
