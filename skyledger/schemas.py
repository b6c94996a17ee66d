"""Schemas for the five input files and the publisher's change feeds.

A layout is a file schema whose text columns declare a width. `CharType` is used for codes, where
trailing spaces are padding; `VarcharType` is used for names, where trailing spaces are
significant. Both are stored as plain strings.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_widths(layout: StructType) -> dict[str, int]:
    """Return the declared width of each text column."""
    return {
        field.name: field.dataType.length
        for field in layout
        if isinstance(field.dataType, (CharType, VarcharType))
    }


def get_storage_types(layout: StructType) -> dict[str, DataType]:
    """Return each column's storage type, mapping char and varchar to string."""
    widths = get_column_widths(layout)
    return {
        field.name: STRING if field.name in widths else field.dataType
        for field in layout
    }


CODE_LIST_SCHEMA = record(code=CharType(2), name=VarcharType(50))

# The fields of each input file, in file order.
LAYOUTS = {
    "observations": record(
        id=CharType(11),
        date=INT,
        element=CharType(4),
        value=INT,
        m_flag=CharType(1),
        q_flag=CharType(1),
        s_flag=CharType(1),
        obs_time=CharType(4),
    ),
    "stations": record(
        id=CharType(11),
        latitude=DOUBLE,
        longitude=DOUBLE,
        elevation=DOUBLE,
        state=CharType(2),
        name=VarcharType(255),
        gsn_flag=CharType(3),
        hcn_crn_flag=CharType(3),
        wmo_id=CharType(5),
    ),
    "inventory": record(
        id=CharType(11),
        latitude=DOUBLE,
        longitude=DOUBLE,
        element=CharType(4),
        firstyear=INT,
        lastyear=INT,
    ),
    "states": CODE_LIST_SCHEMA,
    "countries": CODE_LIST_SCHEMA,
}

OBSERVATION_COLUMNS = {**get_storage_types(LAYOUTS["observations"]), "file_year": INT}
STATION_COLUMNS = get_storage_types(LAYOUTS["stations"])
STATION_ATTRIBUTES = {
    name: dtype for name, dtype in STATION_COLUMNS.items() if name != "id"
}
LINES_SCHEMA = record(file_name=STRING, line=STRING)

SOURCE_TABLES = {
    **{name: record(**get_storage_types(layout)) for name, layout in LAYOUTS.items()},
    "observations": record(**OBSERVATION_COLUMNS),
    "observation_lines": LINES_SCHEMA,
    "metadata_lines": LINES_SCHEMA,
    "code_lines": LINES_SCHEMA,
    "observation_changes": record(
        change_id=LONG, issued_at=TIMESTAMP, change_type=STRING, **OBSERVATION_COLUMNS
    ),
    "station_changes": record(change_id=LONG, effective_date=DATE, **STATION_COLUMNS),
}

# The years for which the archive has an observation file.
ARCHIVE_YEARS = (1750, *range(1763, 2022))
