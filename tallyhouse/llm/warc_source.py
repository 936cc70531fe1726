"""A Spark data source named ``warc`` for WARC archives on any Arrow-supported file system."""

import io
import operator
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_records import CorruptArchiveError, encode_record, scan_records

# Maps each single-header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}
_BLOCK_COLUMNS = {"http_head", "payload"}
_FILTERABLE_COLUMNS = [
    name for name, dtype in COLUMN_TYPES.items() if dtype in ("string", "long")
]
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES = 8 << 20
_READ_BUFFER = 1 << 20


class WarcSource(source.DataSource):
    """Data source that reads and appends WARC records with the ``COLUMN_TYPES`` schema.

    Reads accept the ``partition_bytes`` option and a schema of only the required columns. Any extra
    string column is populated from the header of the same name. Writes accept ``file_bytes``, the
    gzip ``level`` (0 for uncompressed files) and a default ``date`` for rows without one.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in COLUMN_TYPES.items())

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten: append, or write to a new folder"
            )
        file_bytes = int(self.options.get("file_bytes", 128 << 20))
        level = int(self.options.get("level", 1))
        now = datetime.now(UTC)
        date = self.options.get("date", f"{now:%Y-%m-%dT%H:%M:%SZ}")
        return WarcWriter(self.options["path"], file_bytes, level, date)


class WarcReader(source.DataSourceReader):
    """Reader that applies pushed-down filters to a record's headers before decoding its block.

    Filters on ``file`` are evaluated at planning time, so pruned archives are never opened.
    """

    def __init__(self, path: str, schema: pa.Schema, partition_bytes: int) -> None:
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._further_headers = [
            name for name in schema.names if name not in COLUMN_TYPES
        ]
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        filterable = {*_FILTERABLE_COLUMNS, *self._further_headers}
        self._filters = [f for f in filters if _get_filter_column(f) in filterable]
        return [f for f in filters if _get_filter_column(f) not in filterable]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files into partitions, largest first. Gzip members are not splittable."""
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for file in sorted(self._archives(), key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups, group_bytes = [*file_groups, []], 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(group) for group in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _archives(self) -> list[FileInfo]:
        fs, path = _open_file_system(self._path)
        archives = [fs.get_file_info(path)]
        if not archives[0].is_file:
            entries = fs.get_file_info(FileSelector(path, recursive=True))
            archives = [
                info
                for info in entries
                if info.is_file and info.path.endswith(_SUFFIXES)
            ]
        file_filters = [f for f in self._filters if _get_filter_column(f) == "file"]
        return [
            info
            for info in archives
            if all(_evaluate_filter(f, {"file": info.path}) for f in file_filters)
        ]

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        fs, _ = _open_file_system(self._path)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for path in paths:
            with io.BufferedReader(fs.open_input_file(path), _READ_BUFFER) as file:
                try:
                    for offset, headers, read_block in scan_records(file):
                        row = {"file": path, "offset": offset} | _parse_header_columns(
                            headers
                        )
                        row |= {
                            name: headers.get(name.lower())
                            for name in self._further_headers
                        }
                        if all(_evaluate_filter(f, row) for f in self._filters):
                            yield (
                                row | _parse_block_columns(row, read_block)
                                if needs_block
                                else row
                            )
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    drafts: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writer that stages output in temporary files, which readers ignore.

    The commit publishes the files from one attempt of each task.
    """

    path: str
    file_bytes: int
    level: int
    date: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = _open_file_system(self.path)
        fs.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        temp_paths = []
        for first_record in records:
            temp_paths.append(
                f"{output_dir}/{uuid4().hex}{_SUFFIXES[self.level > 0]}.open"
            )
            with fs.open_output_stream(temp_paths[-1], None, _READ_BUFFER) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(temp_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, output_dir = _open_file_system(self.path)
        fs.create_dir(output_dir)
        for temp_path in (path for message in messages for path in message.drafts):
            fs.move(temp_path, temp_path.removesuffix(".open"))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, _ = _open_file_system(self.path)
        for temp_path in (
            path for message in messages if message for path in message.drafts
        ):
            if fs.get_file_info(temp_path).type != FileType.NotFound:
                fs.delete_file(temp_path)

    def _encode(self, row: dict) -> bytes:
        defaults = {
            "record_type": "resource",
            "record_id": f"<{uuid4().urn}>",
            "date": self.date,
        }
        headers = {
            header: value
            for name, header in HEADER_COLUMNS.items()
            if (value := row.get(name) or defaults.get(name))
        }
        reserved = {"content-length", *map(str.lower, headers)}
        extras = row.get("headers") or []
        headers |= {
            name: value
            for name, value in extras
            if value and name.lower() not in reserved
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(headers, block, self.level)


def _open_file_system(path: str) -> tuple[FileSystem, str]:
    has_scheme = ":/" in path
    uri = path.replace("s3a://", "s3://", 1) if has_scheme else os.path.abspath(path)
    return FileSystem.from_uri(uri)


def _parse_header_columns(headers: dict[str, str]) -> dict:
    columns = {
        name: headers.get(header.lower()) for name, header in HEADER_COLUMNS.items()
    }
    return columns | {
        "content_length": int(headers["content-length"]),
        "headers": headers,
    }


def _parse_block_columns(row: dict, read_block: Callable[[], bytes]) -> dict:
    """Split an HTTP block into head and payload. Return any other block as the payload."""
    if not (row["content_type"] or "").startswith("application/http"):
        return {"payload": read_block()}
    head, separator, payload = read_block().partition(b"\r\n\r\n")
    return {"http_head": head + separator, "payload": payload}


def _get_filter_column(condition: source.Filter) -> str | None:
    """Return the filter's top-level column, or None if ``_evaluate_filter`` cannot handle it."""
    if isinstance(condition, source.Not):
        return _get_filter_column(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, source.IsNull, source.IsNotNull)
    return (
        condition.attribute[0]
        if is_supported and len(condition.attribute) == 1
        else None
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a supported filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
