"""Typing and validating comma-separated lines with built-in string functions.

In this dialect only an unquoted empty field is null, double quotes protect commas, and a quote
inside quotes is doubled. A backslash is an ordinary character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    IntegerType,
    StructField,
    StructType,
    VarcharType,
)

from skyledger.functions.logic import any_of
from skyledger.functions.text import exceeds_width
from skyledger.operators.checks import refused
from skyledger.schemas import DOUBLE, INT, get_column_widths

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
NON_FINITE_LITERALS = ["NaN", "Infinity", "-Infinity"]
# Numbers, or nothing, that are valid on sight.
PLAIN_NUMBER_PATTERNS = {
    INT: r"(?:-?[0-9]{1,9})?",
    DOUBLE: r"(?:-?[0-9]{1,9}(?:\.[0-9]*)?)?",
}

FIELD_AND_COMMA_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
# While quotes are taken off, a line feed is the escape character: alone it stands for `""`.
SEPARATOR = "\n,"
EMPTY_TEXT = "\n"
LINE_FEED = "\n_"
QUOTED_EMPTY_FIELD_PATTERN = rf'(?<=\A|{SEPARATOR})""(?={SEPARATOR}|\z)'
# A quoted stretch; if another follows at once, the two quotes between them stand for one.
QUOTED_SEGMENT_PATTERN = r'"([^"]*)"(?=("?))'


class LineFormat:
    """The expressions that turn rows of `file_name` and `line` into the columns of a layout.

    With `non_finite`, a decimal may also be spelled NaN, Infinity or -Infinity. With `spanning`,
    a `line` may hold line feeds inside its quotes.
    """

    def __init__(
        self, layout: StructType, non_finite: bool = False, spanning: bool = False
    ):
        self.layout = layout
        line = (
            F.replace("line", F.lit("\n"), F.lit(LINE_FEED))
            if spanning
            else F.col("line")
        )
        self._fields = F.when(line.contains('"'), _split_quoted(line)).otherwise(
            F.split(line, ",")
        )

        miscounted = F.size("fields") != len(layout)
        self._texts = {
            name: _extract_field(place, spanning)
            for place, name in enumerate(layout.names)
        }
        self._texts["reason"] = F.when(F.isnull("fields"), "quote").when(
            miscounted, "field_count"
        )

        limits = get_column_widths(layout)
        typed = {field.name: _cast_field(field, non_finite) for field in layout}
        numbers = [name for name in layout.names if name not in limits]
        bad_number = any_of(
            F.isnotnull(name) & typed[name].isNull() for name in numbers
        )
        bad_width = any_of(exceeds_width(name, width) for name, width in limits.items())
        reason = F.coalesce(
            "reason", F.when(bad_number, "number").when(bad_width, "width")
        )
        self._values = {**typed, "reason": reason}

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return every line's columns and its `reason` for refusal.

        The reason is the first that applies of `quote` (one is left open), `field_count`,
        `number` and `width`, and null for a good line. `line` is kept only where it is refused.
        Other columns of `lines` are carried along.
        """
        judged = lines
        for step in ({"fields": self._fields}, self._texts, self._values):
            judged = judged.select(*lines.columns, _prevent_inlining(step))
        refused_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
        carried = lines.drop("line").columns
        return judged.select(*carried, *self.layout.names, refused_line, "reason")

    def faults(self, lines: DataFrame) -> DataFrame:
        """Return the `file_name`, `line` and `reason` of the lines that `parse` refuses.

        One pattern passes the great majority of lines unparsed, so that validating a delivery
        costs little more than reading it.
        """
        kinds = (field.dataType for field in self.layout)
        plain = ",".join(
            PLAIN_NUMBER_PATTERNS.get(kind) or f'[^,"]{{0,{kind.length}}}'
            for kind in kinds
        )
        doubtful = lines.filter(~F.col("line").rlike(rf"\A{plain}\z"))
        return refused(self.parse(doubtful)).select("file_name", "line", "reason")


def has_open_quote(line: Column) -> Column:
    """Say whether a line has an odd number of double quotes."""
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return line.contains('"') & (quotes % 2 == 1)


def _prevent_inlining(computed: dict[str, Column]) -> Column:
    """Project through a generator, which the optimizer does not merge with its neighbours.

    Merged, a later filter would split the line again for every field that it depends on, and the
    generated method would outgrow what the JVM is willing to compile.
    """
    columns = (column.alias(name) for name, column in computed.items())
    return F.inline(F.array(F.struct(*columns)))


def _cast_field(field: StructField, non_finite: bool) -> Column:
    """Convert a field. The patterns keep out what a cast would let pass, such as 1d."""
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, CharType):
        return F.rtrim(text)
    if isinstance(kind, VarcharType):
        return F.substring(text, 1, kind.length)
    if isinstance(kind, IntegerType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))
    number = text.try_cast(kind)
    valid = text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf"))
    return F.when(
        valid | text.isin(NON_FINITE_LITERALS) if non_finite else valid, number
    )


def _split_quoted(line: Column) -> Column:
    """Return the unquoted fields of a line with quotes, or null if one is left open."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA_PATTERN), 1
    )
    marked = F.regexp_replace(
        F.array_join(fields, SEPARATOR), QUOTED_EMPTY_FIELD_PATTERN, EMPTY_TEXT
    )
    unquoted = F.regexp_replace(marked, QUOTED_SEGMENT_PATTERN, "$1$2")
    return F.when(~has_open_quote(line), F.split(unquoted, SEPARATOR))


def _extract_field(place: int, spanning: bool) -> Column:
    text = F.get("fields", place)
    value = F.replace(text, F.lit(LINE_FEED), F.lit("\n")) if spanning else text
    return F.when(text == EMPTY_TEXT, "").when(text != "", value)
