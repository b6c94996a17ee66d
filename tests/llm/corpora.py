"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.sources.inputs import create_literal_df

NO_BREAK_SPACE = chr(0xA0)
LINE_SEPARATOR = chr(0x2028)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Two\tWORDS \n",
    f"ÉCOLE École{NO_BREAK_SPACE}école İß{LINE_SEPARATOR}x\x1cy\x85z \x00 日本語のテキスト 🙂🙂",
    "a b c a b c\na b c\n\n \na b c\na b c \r\n#* $% &|<>",
    "it's <|endoftext|>  <|endoftext|>\n\n they'll pay 3.50, x_. ½.",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row edition words matches fingerprint keeper repeat start rest gaps redacted digest kept"
    " stratum position draw length message parent _origin"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate random text that shares no long word sequence with text from another seed."""
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return (doc_id, text) with unusual and very long texts, duplicate rows/IDs, and null IDs."""
    shared_text = generate_text("shared", 70)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text('long', 70_000)} {shared_text}"),
        *[(21, f"{generate_text(21, 60)}\n{shared_text}")] * 2,
        (22, generate_text(22, 60)),
        (22, f"{shared_text} {generate_text(23, 60)}"),
        (None, shared_text),
        (None, None),
        (-(2**63), generate_text(24, 55)),
        (2**63 - 1, generate_text(24, 55)),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def write_corpus(corpus_dir, **tables):
    """Write the given rows as corpus tables in Parquet, leaving unspecified tables empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
