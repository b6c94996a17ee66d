"""The `warc` Python data source, which reads and writes directories of web archives.

The reader splits large gzip files into byte ranges and packs ranges and small files into
partitions. Predicates on header columns are pushed down and evaluated on the headers alone.
Blocks are not decoded for filtered-out records, or at all if the schema omits `payload`. A few
extra members are decompressed only at split points, to verify the record boundary.
"""

import io
import json
import operator
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.warc_records import Headers, encode_record, read_range

# Built-in columns that each map to a single header and support predicate pushdown.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
SUFFIXES = (".warc", ".warc.gz")
FILE_BYTES = 128 * 2**20
# Files up to this size are not split just to increase parallelism.
SMALL_FILE_BYTES = 16 * 2**20
BUFFER_BYTES = 2**16
BATCH_BYTES = 8 * 2**20
BATCH_ROWS = 2048
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


class WarcSource(api.DataSource):
    """A data source for WARC files at any path that pyarrow can open.

    Read options: `partitionBytes`, `minPartitions`, `payloads` and `headerColumns` (a JSON object
    mapping extra columns to header names).
    Write options: `fileBytes` and `compression` (`gzip` or `none`).

    Read through `read_warc`, which prevents pushed filters from leaking between queries.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            "file string, offset long",
            *(f"`{name}` string" for name in _header_columns(self.options)),
            "content_length long, headers map<string, string>",
        ]
        if self.options.get("payloads", "true") == "true":
            columns.append("payload binary")
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A file split covering the records that begin in the byte range `[start, stop)`."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(api.DataSourceReader):
    """Reads any subset of the source's columns."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", FILE_BYTES))
        self._fewest_partitions = int(options.get("minPartitions", 1))
        self._layout = to_arrow_schema(schema)
        self._header_columns = _header_columns(options)
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        columns = {*self._header_columns, "content_length"}
        self._filters = [f for f in filters if _is_supported_filter(f, columns)]
        return [f for f in filters if not _is_supported_filter(f, columns)]

    def partitions(self) -> Sequence[api.InputPartition]:
        """Split oversized files, then bin-pack all splits into partitions, largest first."""
        filesystem, root = _resolve_filesystem(self._path)
        root_info = filesystem.get_file_info(root)
        if root_info.is_file:
            files = [root_info]
        else:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(SUFFIXES)
            ]
        target_size = sum(file.size for file in files) / self._fewest_partitions
        max_split_bytes = min(self._partition_bytes, max(target_size, SMALL_FILE_BYTES))
        splits = chain.from_iterable(
            _split_file(file, max_split_bytes) for file in files
        )
        groups, group_size = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if group_size and group_size + split.size > min(
                self._partition_bytes, target_size
            ):
                groups.append([])
                group_size = 0
            groups[-1].append(split)
            group_size += split.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"")
            if batch_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._layout)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)

    def _rows(self, split: FileRange) -> Iterator[dict]:
        path, start, stop = split
        needs_block = (
            self._wanted if "payload" in self._layout.names else lambda _: False
        )
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
            try:
                for offset, headers, block in read_range(
                    file, needs_block, start, stop
                ):
                    if block is not None or self._wanted(headers):
                        metadata = {"file": path, "offset": offset, "headers": headers}
                        yield metadata | self._fields(headers) | {
                            "payload": _extract_payload(headers, block)
                        }
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _wanted(self, headers: Headers) -> bool:
        fields = self._fields(headers)
        return all(
            _evaluate_predicate(predicate, fields) for predicate in self._filters
        )

    def _fields(self, headers: Headers) -> dict[str, str | int | None]:
        fields = {
            column: headers.get(name) for column, name in self._header_columns.items()
        }
        return fields | {"content_length": int(headers["content-length"])}


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    """The files written by one task. Readers ignore them until commit removes their suffix."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows of a `headers` map and a `block`. Null headers are omitted, and missing record
    ids are generated. Files from failed or duplicate task attempts never become visible.
    """

    UNFINISHED = ".open"

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        records, paths = self._records(iterator), []
        for first_record in records:
            paths.append(
                f"{root}/{uuid4().hex}{SUFFIXES[self._compress]}{self.UNFINISHED}"
            )
            with filesystem.open_output_stream(paths[-1], None, BUFFER_BYTES) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(self.UNFINISHED))

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for fields, block in zip(batch["headers"], batch["block"]):
                headers = {
                    name: value
                    for name, value in fields.as_py() or ()
                    if value is not None
                }
                headers.setdefault("WARC-Record-ID", f"<{uuid4().urn}>")
                yield encode_record(headers, block.as_py() or b"", self._compress)


def _split_file(file: fs.FileInfo, max_split_bytes: float) -> Iterator[FileRange]:
    """Split a gzip file into evenly sized byte ranges.

    Uncompressed files are not splittable: a record looks the same as one embedded in a block.
    """
    num_splits = (
        max(ceil(file.size / max_split_bytes), 1) if file.extension == "gz" else 1
    )
    offsets = (file.size * i // num_splits for i in range(num_splits + 1))
    return (FileRange(file.path, start, stop) for start, stop in pairwise(offsets))


def _header_columns(options: dict[str, str]) -> dict[str, str]:
    extra_columns = json.loads(options.get("headerColumns", "{}"))
    return HEADER_COLUMNS | {
        column: name.lower() for column, name in extra_columns.items()
    }


def _extract_payload(headers: Headers, block: bytes | None) -> bytes | None:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    if block and headers.get("content-type", "").lower().startswith("application/http"):
        return block[HTTP_HEADER_END.search(block).end() :]
    return block


def _is_supported_filter(predicate: api.Filter, columns: set[str]) -> bool:
    if isinstance(predicate, api.Not):
        return _is_supported_filter(predicate.child, columns)
    supported = isinstance(
        predicate, (*COMPARISONS, api.EqualNullSafe, api.IsNull, api.IsNotNull)
    )
    return supported and ".".join(predicate.attribute) in columns


def _evaluate_predicate(predicate: api.Filter, fields: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, with None for unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, fields)
        return None if child_result is None else not child_result
    value = fields[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return COMPARISONS[type(predicate)](value, predicate.value)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
