"""Column expressions that validate and parse the three headerless text formats.

* points and centroids: ``x,y``, with any extra fields ignored;
* cluster lists: ``head|x,y|x,y``, one cluster per line;
* real-valued centres: ``id,f1,...,fd``.

Each ``*_defect`` expression returns a line's first validation error code, or null if it is valid.
A ``line`` argument may have a trailing CR from a CRLF file; a ``text`` argument has it stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kentro.functions.vectors import all_finite

FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"
NOT_NUMBER = "not_number"

# Accepted number formats: ASCII digits, an optional sign and no surrounding whitespace.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?"
# Fast path: up to nine digits always fit in int32, so one match accepts nearly all valid lines.
_SHORT_PAIR_PATTERN = r"[+-]?[0-9]{1,9}+,[+-]?[0-9]{1,9}+"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by CRLF line endings, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_point_coordinates(line: Column) -> tuple[Column, Column]:
    """Parse the first two fields as bigints. The result is only meaningful for a valid line."""
    pair = F.substring_index(line, ",", 2)
    return _parse_int32(F.substring_index(pair, ",", 1)), _parse_int32(
        F.substring_index(pair, ",", -1)
    )


def point_defect(line: Column) -> Column:
    """Return the error code for a point line, or null if it is valid.

    Trailing empty fields are not counted, so ``1,`` has too few fields.
    """
    text = strip_carriage_return(line)
    x, y = parse_point_coordinates(line)
    out_of_range = F.when(x.isNull() | y.isNull(), OUT_OF_RANGE)
    return F.when(
        ~line.rlike(rf"\A{_SHORT_PAIR_PATTERN}(,|\r?\z)"),
        F.when(
            text.rlike(rf"\A{INTEGER_PATTERN},{INTEGER_PATTERN}(,|\z)"), out_of_range
        )
        .when(text.rlike(",[^,]"), NOT_INTEGER)
        .otherwise(FIELD_COUNT),
    )


def parse_cluster_members(text: Column) -> Column:
    """Parse the members of a cluster line into an array of ``(x, y)`` structs, preserving order."""

    def parse_member(token: Column) -> Column:
        x, y = parse_point_coordinates(token)
        return F.struct(x.alias("x"), y.alias("y"))

    tokens = F.split(_strip_trailing_pipes(text), r"\|")
    return F.transform(F.filter(tokens, lambda _, index: index > 0), parse_member)


def cluster_defect(line: Column) -> Column:
    """Return the error code for a cluster line, or null if it is valid.

    The head and trailing empty tokens are ignored, so a line with no members is valid.
    """
    text = strip_carriage_return(line)

    def has_nonmatching_member(pattern: str) -> Column:
        return _strip_trailing_pipes(text).rlike(rf"\|(?!{pattern},*+(\||\z))")

    has_overflow = F.exists(
        parse_cluster_members(text), lambda m: m["x"].isNull() | m["y"].isNull()
    )
    return F.when(
        has_nonmatching_member(_SHORT_PAIR_PATTERN),
        F.when(has_nonmatching_member("[^,|]*+,[^,|]++"), FIELD_COUNT)
        .when(
            has_nonmatching_member(f"{INTEGER_PATTERN},{INTEGER_PATTERN}"), NOT_INTEGER
        )
        .when(has_overflow, OUT_OF_RANGE),
    )


def parse_centre_id(text: Column) -> Column:
    return _parse_int32(F.substring_index(text, ",", 1))


def parse_centre_values(text: Column) -> Column:
    return F.transform(
        _split_centre_fields(text), lambda value: value.try_cast("double")
    )


def centre_defect(line: Column) -> Column:
    text = strip_carriage_return(line)
    all_numeric = F.forall(
        _split_centre_fields(text), lambda value: value.rlike(rf"\A{DECIMAL_PATTERN}\z")
    )
    return (
        F.when(~text.contains(","), FIELD_COUNT)
        .when(~text.rlike(rf"\A{INTEGER_PATTERN},"), NOT_INTEGER)
        .when(~all_numeric, NOT_NUMBER)
        .when(
            parse_centre_id(text).isNull() | ~all_finite(parse_centre_values(text)),
            OUT_OF_RANGE,
        )
    )


def _split_centre_fields(text: Column) -> Column:
    return F.filter(F.split(text, ","), lambda _, index: index > 0)


def _strip_trailing_pipes(text: Column) -> Column:
    return F.rtrim(text, F.lit("|"))


def _parse_int32(field: Column) -> Column:
    return field.try_cast("int").cast("bigint")
