import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.awkward import EDGE_CASE_VALUES
from tests.support.tables import collect_rows
from tillhouse.functions import csv_text
from tillhouse.functions.casts import SPARK_TYPES, safe_cast
from tillhouse.functions.file_names import archive_path
from tillhouse.functions.measures import bucketize, money_sum
from tillhouse.functions.times import month_starts
from tillhouse.session import create_literal_df


def generate_all_strings(alphabet: str, max_len: int) -> list[tuple[str]]:
    return [
        ("".join(chars),)
        for length in range(max_len + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_short_lines_are_parsed_like_python_csv_reader(spark):
    line = F.col("line")
    parsed_df = create_literal_df(
        spark, generate_all_strings('a," \\', 6), "line string"
    ).select(
        line,
        csv_text.fields(line),
        csv_text.width(line),
        csv_text.all_fields_blank(line),
        csv_text.all_fields_empty(line),
    )
    for text, *actual in parsed_df.collect():
        fields = by_hand.fields(text)
        assert actual == [
            fields,
            len(fields),
            all(map(by_hand.is_blank, fields)),
            not any(fields),
        ], text


def test_split_header_and_body_handles_mixed_line_endings(spark):
    files_df = create_literal_df(
        spark, generate_all_strings("a\r\n", 6), "text string"
    ).withColumn("content", F.expr("binary(text)"))
    for text, header, body in (
        csv_text.split_header_and_body(files_df)
        .select("text", "header", "body")
        .collect()
    ):
        assert [header, *body] == (by_hand.lines(text) or [""]), repr(text)


def test_long_quoted_field_is_not_truncated(spark):
    value = 'x,"' * 200_000
    lines_df = create_literal_df(
        spark, [('a,"' + value.replace('"', '""') + '",z',)], "line string"
    )
    assert lines_df.select(csv_text.fields(F.col("line"))).first()[0] == [
        "a",
        value,
        "z",
    ]


@pytest.mark.parametrize("data_type", sorted(SPARK_TYPES.keys() - {"STRING"}))
def test_safe_cast_accepts_only_well_formed_values(spark, data_type):
    texts = [
        *itertools.chain(*EDGE_CASE_VALUES.values()),
        "",
        "5\n",
        "true\n",
        "-9223372036854775808",
        "0001-01-01",
    ]
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    for row in collect_rows(
        df.withColumn("value", safe_cast(F.col("text"), data_type))
    ):
        assert row["value"] == by_hand.cast(row["text"], data_type), row


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([None], 0.0),
        ([1.0, 0.005], 1.01),
        ([-1.0, -0.005], -1.01),
        ([1e15, 0.01, -1e15], 0.01),
        ([1e300, 5.0], 1e300),
    ],
)
def test_money_sum_is_exact(spark, amounts, total):
    df = create_literal_df(spark, [(amount,) for amount in amounts], "amount double")
    assert df.select(money_sum("amount")).first()[0] == total


def test_bucketize_lower_bounds_are_inclusive(spark):
    df = create_literal_df(spark, [(None,), (9,), (10,), (19,), (20,)], "value int")
    labels = df.select(
        bucketize(F.col("value"), "low", [(10, "middle"), (20, "high")])
    ).collect()
    assert [label for (label,) in labels] == [None, "low", "middle", "middle", "high"]


def test_archive_path_replaces_only_first_validated_segment(spark):
    path = (
        spark.range(1)
        .select(archive_path(F.lit("shop/validated/a/validated/b.csv")))
        .first()[0]
    )
    assert path == "shop/archive/a/validated/b.csv"


def test_month_starts_handles_year_boundary():
    assert month_starts(date(2026, 2, 17), 3) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
