"""Tests for the CSV dialect. All malformed lines are synthetic."""

import itertools
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, VarcharType

from skyledger.operators.checks import accepted, refused
from skyledger.schemas import DATE, DOUBLE, INT, LINES_SCHEMA, STRING, record
from skyledger.sources.csv_files import (
    Delivery,
    csv_export,
    csv_load,
    csv_load_yearly,
    read_export,
)
from skyledger.sources.csv_lines import LineFormat
from skyledger.sources.inputs import create_literal_df
from tests.samples import collect_sorted_rows, write_files

CSV_SCHEMA = record(code=CharType(2), count=INT, size=DOUBLE, name=VarcharType(5))
VALID_LINES = {
    "AB,1,2.5,x": ("AB", 1, 2.5, "x"),
    ",,,": (None, None, None, None),
    '"",,,""': ("", None, None, ""),
    '"A,","-1"," .5 ","a""b"': ("A,", -1, 0.5, 'a"b'),
    "A    , +007 ,1E2,ab        ": ("A", 7, 100.0, "ab   "),
    " A,-2147483648,5., é😀": (" A", -(2**31), 5.0, " é😀"),
    '"""",,,a"b,"c': ('"', None, None, "ab,c"),
    "\\N,,,a\\": ("\\N", None, None, "a\\"),
}
INVALID_LINES = {
    '"AB,1,2,x': "quote",
    '"ABC': "quote",
    "": "field_count",
    "AB;1;2;x": "field_count",
    "ABC,x,2,x,": "field_count",
    'AB,"",2,x': "number",
    "AB,1.0,2,x": "number",
    "AB,2147483648,2,x": "number",
    "AB,\t1,2,x": "number",
    "AB,1,NaN,x": "number",
    "AB,1,1e999,x": "number",
    "ABC,1,2d,x": "number",
    "ABC,1,2,x": "width",
    "AB\t,1,2,x": "width",
    "AB,1,2," + '"' + "#," * 50_000 + '"': "width",
}


def parse_test_lines(spark, lines, schema=CSV_SCHEMA):
    """Parse lines, using the text of each line as its file name."""
    return LineFormat(schema).parse(
        create_literal_df(spark, [(line, line) for line in lines], LINES_SCHEMA)
    )


def test_parses_valid_lines_and_reports_first_rejection_reason(spark):
    parsed_df = parse_test_lines(spark, [*VALID_LINES, *INVALID_LINES])
    assert {
        row[0]: row[1:-1] for row in collect_sorted_rows(accepted(parsed_df))
    } == VALID_LINES
    assert (
        dict(collect_sorted_rows(refused(parsed_df), "line", "reason")) == INVALID_LINES
    )


def test_fast_validation_reports_same_errors_as_parsing(spark):
    lines_df = create_literal_df(
        spark,
        [("a.csv", line) for line in (*VALID_LINES, *INVALID_LINES)],
        LINES_SCHEMA,
    )
    assert (
        dict(
            collect_sorted_rows(
                LineFormat(CSV_SCHEMA).faults(lines_df), "line", "reason"
            )
        )
        == INVALID_LINES
    )


def test_non_finite_option_accepts_infinity_but_rejects_overflow(spark):
    lines_df = create_literal_df(
        spark, [("a.csv", ",,-Infinity,"), ("a.csv", ",,1e999,")], LINES_SCHEMA
    )
    parsed_df = LineFormat(CSV_SCHEMA, non_finite=True).parse(lines_df)
    assert collect_sorted_rows(parsed_df, "size", "reason") == [
        (None, "number"),
        (float("-inf"), None),
    ]


def reference_split_line(line):
    """Split a line into fields character by character, returning None for an unclosed quote."""
    fields, in_quotes, previous = [None], False, ""
    for character in line:
        if character == '"':
            fields[-1] = (fields[-1] or "") + (
                '"' if previous == '"' and not in_quotes else ""
            )
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append(None)
        else:
            fields[-1] = (fields[-1] or "") + character
        previous = character
    return None if in_quotes else fields


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    schema = record(left=VarcharType(9), right=VarcharType(9))
    for line, left, right, _, reason in parse_test_lines(
        spark, lines, schema
    ).collect():
        fields = reference_split_line(line)
        if fields is None or len(fields) != 2:
            assert reason == ("quote" if fields is None else "field_count")
        else:
            assert [left, right, reason] == [*fields, None]


def test_yearly_load_adds_file_year(spark, tmp_path):
    files = {"1999.csv": "A,2000,,\r\nB,,,", "2000.csv": "C,,,\n", "2001.csv": "D,,,\n"}
    delivery = Delivery(spark, write_files(tmp_path, files))
    assert delivery.years_among([1998, 1999, 2000]) == [1999, 2000]
    df = csv_load_yearly(delivery, [1999, 2000], CSV_SCHEMA).rows
    assert collect_sorted_rows(df, "code", "file_year") == [
        ("A", 1999),
        ("B", 1999),
        ("C", 2000),
    ]


def test_quoted_newlines_require_multiline_option(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": 'A,1,,"x\ny"\n"",2,,\nB\nC,x,,\n', "b.csv": "D,3,,\n"}
    )
    multiline_result = csv_load(
        Delivery(spark, folder, multiline=True), ["a.csv", "b.csv"], CSV_SCHEMA
    )
    assert collect_sorted_rows(multiline_result.rows, "code", "name") == [
        ("", None),
        ("A", "x\ny"),
        ("D", None),
    ]
    assert collect_sorted_rows(multiline_result.refused, "line", "reason") == [
        ("B", "field_count"),
        ("C,x,,", "number"),
    ]
    single_line_result = csv_load(Delivery(spark, folder), ["a.csv"], CSV_SCHEMA)
    assert single_line_result.refused.filter("reason = 'quote'").count() == 2


def test_unbalanced_quotes_reject_only_affected_lines(spark, tmp_path):
    valid_lines = [f"A,{number},," for number in range(20)]
    lines = [
        *valid_lines[:2],
        'B,1,,"',
        *valid_lines[2:10],
        'C,1,,"x',
        'y"',
        *valid_lines[10:],
    ]
    folder = write_files(
        tmp_path, {"a.csv": "\n".join(lines), "b.csv": 'D,1,,"too\nlong"\n'}
    )
    result = csv_load(
        Delivery(spark, folder, multiline=True), ["a.csv", "b.csv"], CSV_SCHEMA
    )
    assert collect_sorted_rows(result.rows, "code", "name") == [("A", None)] * 20 + [
        ("C", "x\ny")
    ]
    assert collect_sorted_rows(result.refused) == [
        ("a.csv", 'B,1,,"', "quote"),
        ("b.csv", 'D,1,,"too', "quote"),
        ("b.csv", 'long"', "quote"),
    ]


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "37")
    names = ["a\nb", "\n", "\r\n\r", "\n,\n_", "x", 'a\n"\nb', "\n\n\n", "\r", ""] * 4
    records = (
        f'"",{n},,"{name.replace('"', '""')}"\r\n' for n, name in enumerate(names)
    )
    delivery = Delivery(
        spark, write_files(tmp_path, {"a.csv": "".join(records)}), multiline=True
    )
    assert (
        delivery.scan(["a.csv"]).select(F.spark_partition_id()).distinct().count() > 10
    )
    result = csv_load(delivery, ["a.csv"], CSV_SCHEMA)
    assert collect_sorted_rows(result.rows, "count", "name") == list(enumerate(names))
    assert result.refused.isEmpty()


def test_ambiguous_quote_closes_current_record(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": '"a\nb"c\nd"e\nf"\n'})
    result = csv_load(
        Delivery(spark, folder, multiline=True), ["a.csv"], record(name=CharType(9))
    )
    assert collect_sorted_rows(result.rows, "name") == [("a\nbc",), ("de\nf",)]


TEXTS = st.none() | st.text('a ,"\\\n\r\t#\0é😀', max_size=6)
EXPORT_ROWS = st.tuples(
    st.integers(0, 9),
    TEXTS,
    st.none() | st.floats(allow_nan=False),
    st.dates(date(1700, 1, 1)),
    TEXTS,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(EXPORT_ROWS, min_size=60, max_size=60))
def test_export_round_trip_is_lossless(spark, tmp_path_factory, rows):
    schema = record(number=INT, text=STRING, size=DOUBLE, day=DATE, last=STRING)
    source_df = create_literal_df(spark, rows, schema)
    # All examples share a folder, so each export must also overwrite the previous one.
    folder = str(tmp_path_factory.getbasetemp() / "export")
    csv_export(source_df, folder)
    assert collect_sorted_rows(
        read_export(spark, folder, schema)
    ) == collect_sorted_rows(source_df)


def test_export_formatting_and_quoting(spark, tmp_path):
    df = spark.sql(
        """SELECT DATE '1763-01-31', string(NULL), '', ' a ', 'b,"c"', 'd\\\\'"""
    )
    csv_export(df, str(tmp_path))
    (file,) = tmp_path.glob("part-*.csv")
    assert file.read_text() == '1763-01-31,,"", a ,"b,""c""",d\\\n'


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"thesis.csv": "irreplaceable"})
    with pytest.raises(FileExistsError):
        csv_export(spark.range(1), folder)
    assert (tmp_path / "thesis.csv").exists()
