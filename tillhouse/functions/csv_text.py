"""Parsing for the CSV dialect used by storefront files.

Lines end with LF or CRLF, and fields never span lines. A field that starts with a quote extends to
the closing quote or the end of the line; ``""`` inside it is an escaped quote, and text after the
closing quote remains part of the field. All other quotes, and all backslashes, are literal.

Spark's CSV reader is unsuitable here: it skips empty lines, strips the byte order mark and reports
neither line numbers nor field counts, all of which are needed for validation and the audit trail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import safe_cast

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_ENCODING_EXPR = """CASE
    WHEN startswith(content, X'EFBBBF') THEN 'bom' WHEN is_utf8 THEN 'utf8' WHEN NOT is_utf8 THEN 'invalid'
END"""


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. An empty line yields an empty array."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), F.transform(raw_fields, _unquote))
        .otherwise(F.split(line, ","))
    )


def _unquote(field: Column) -> Column:
    quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
    trailing_text = F.regexp_replace(field, rf'\A"{_QUOTED_TEXT_PATTERN}"?', "")
    unescaped = F.replace(quoted_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        field
    )


def width(line: Column) -> Column:
    """Count the fields in a line without splitting it."""
    return (
        F.when(line == "", 0)
        .when(
            line.contains('"'),
            F.regexp_count(
                F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN)
            ),
        )
        .otherwise(count_occurrences(line, ",") + 1)
    )


def parse_header(header: Column) -> Column:
    return F.transform(fields(header), lambda field: F.trim(field))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only spaces and tabs."""
    return text.rlike(r"\A[ \t]*+\z")


def all_fields_blank(line: Column) -> Column:
    # The regex rejects nearly every line at its first character, short-circuiting the split.
    return line.rlike(r'\A[ \t,"]*+\z') & F.forall(fields(line), is_blank)


def all_fields_empty(line: Column) -> Column:
    return line.rlike(r'\A(?:(?:"")?,)*+"{0,2}\z')


def count_malformed_dates(values: Column, date_columns: Column) -> Column:
    """Count non-blank ``values`` that fail to cast. ``date_columns`` holds (position, DATE or TIMESTAMP) structs."""

    def is_malformed(column: Column) -> Column:
        value = values[column["position"]]
        is_date = column["data_type"] == "DATE"
        failed = F.when(is_date, safe_cast(value, "DATE").isNull()).otherwise(
            safe_cast(value, "TIMESTAMP").isNull()
        )
        return failed & ~is_blank(value)

    return F.size(F.filter(date_columns, is_malformed))


def split_header_and_body(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` (empty for an empty file) and ``body`` (the data lines).

    Also adds ``encoding``, ``is_utf8`` (with or without a byte order mark), ``content_bytes``, the ``data_lines``
    count and the ``lines_before`` offset, which is 0 until :func:`split_into_chunks` is applied. Invalid bytes become
    replacement characters, and a trailing newline does not add a line.
    """
    text_expr = "if(is_utf8, string(content), make_valid_utf8(string(content)))"
    return (
        files_df.selectExpr("*", "is_valid_utf8(string(content)) AS is_utf8")
        .selectExpr(
            "*",
            f"{_ENCODING_EXPR} AS encoding",
            "bigint(octet_length(content)) AS content_bytes",
            rf"split(replace({text_expr}, '\r\n', '\n'), '\n') AS _lines",
        )
        .selectExpr(
            "*",
            "greatest(size(_lines) - if(element_at(_lines, -1) = '', 2, 1), 0) AS data_lines",
        )
        .selectExpr(
            "*",
            "_lines[0] AS header",
            "0 AS lines_before",
            "slice(_lines, 2, data_lines) AS body",
        )
        .drop("content", "_lines")
    )


def split_into_chunks(files_df: DataFrame, size: int) -> DataFrame:
    """Split each file from :func:`split_header_and_body` into rows with at most ``size`` lines in ``body``."""
    starts = f"sequence(0, greatest(data_lines - 1, 0), {size})"
    chunks = f"transform({starts}, start -> struct(start AS lines_before, slice(body, start + 1, {size}) AS body))"
    return files_df.selectExpr("* EXCEPT (lines_before, body)", f"inline({chunks})")


def data_lines(
    files_df: DataFrame, *keep_columns: str | Column, outer: bool = False
) -> DataFrame:
    """Explode files or chunks into one row per data line, with ``line`` and a 1-based ``line_number``.

    With ``outer``, a file with no data lines yields one row in which both are null.
    """
    selected_df = files_df.select(*keep_columns, "lines_before", "body")
    # With a non-outer explode, the optimizer would infer a size filter that splits each file a second time.
    exploded_df = selected_df.select(
        "*", F.posexplode_outer("body").alias("_index", "line")
    )
    lines_df = exploded_df.selectExpr(
        "* EXCEPT (lines_before, body, _index)",
        "lines_before + _index + 1L AS line_number",
    )
    return lines_df if outer else lines_df.where("line IS NOT NULL")
