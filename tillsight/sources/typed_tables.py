"""Many small tables, each with columns of its own, written and read by single jobs.

``TypedTables`` is a Spark data source for rows of ``table_id``, ``line_no`` and
``cells``. Each table becomes Parquet files with one typed column per cell. The files
count once the job's list of files is in place, which is written last and in one step:
a job that dies leaves nothing that a reader would see.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

CELL = "name string, type string, flag boolean, moment timestamp, number double, text string"
SCHEMA = f"table_id long, line_no int, cells array<struct<{CELL.replace(' ', ':').replace(',:', ', ')}>>"
# Where the value of a logical type is kept; all others are text.
VALUE_FIELDS = {
    "boolean": "flag", "datetime": "moment", "numeric": "number", "currency": "number", "percent": "number",
}
ARROW_TYPES = {"flag": pa.bool_(), "moment": pa.timestamp("us", "UTC"), "number": pa.float64(), "text": pa.string()}
FILES_PER_TASK = 200


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def _wide(batch: pa.RecordBatch) -> pa.Table:
    """The rows of one table with a column per cell."""
    cells = batch.column("cells").combine_chunks() if isinstance(batch.column("cells"), pa.ChunkedArray) else batch.column("cells")
    flat, width = cells.flatten(), len(cells[0])
    names, types = (flat.field(name).slice(0, width).to_pylist() for name in ("name", "type"))
    lines = batch.column("line_no")
    columns, fields = [lines], [pa.field("line_no", pa.int32())]
    for position, (name, kind) in enumerate(zip(names, types)):
        value = VALUE_FIELDS.get(kind, "text")
        own = flat.field(value).take(pa.array(np.arange(position, len(flat), width)))
        columns.append(own.cast(ARROW_TYPES[value]))
        fields.append(pa.field(name, ARROW_TYPES[value], metadata={"logical_type": kind}))
    # the row without a number only tells which columns there are
    return pa.Table.from_arrays(columns, schema=pa.schema(fields)).filter(lines.is_valid())


def _long(table_id: int, wide: pa.Table) -> pa.RecordBatch:
    """The inverse of ``_wide``."""
    rows, fields = wide.num_rows, list(wide.schema)[1:]
    parts = {name: [] for name in ("name", "type", *ARROW_TYPES)}
    for position, field in enumerate(fields, 1):
        kind = field.metadata[b"logical_type"].decode()
        parts["name"].append(pa.repeat(field.name, rows))
        parts["type"].append(pa.repeat(kind, rows))
        for value, arrow_type in ARROW_TYPES.items():
            held = VALUE_FIELDS.get(kind, "text") == value
            parts[value].append(wide.column(position).combine_chunks() if held else pa.nulls(rows, arrow_type))
    # cells lie column by column; bring those of a row together
    by_row = pa.array(np.arange(rows * len(fields)).reshape(len(fields), rows).T.ravel())
    flat = pa.StructArray.from_arrays([pa.concat_arrays(part).take(by_row) for part in parts.values()], list(parts))
    cells = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(fields), pa.int32()), flat)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(table_id, pa.int64()), rows), wide.column(0).combine_chunks(), cells], ["table_id", "line_no", "cells"])


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[int, str]]


class TableWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write the rows of a task, which come ordered by table, to a file per table."""
        system, root = _open(self.path)
        files, writer, current = [], None, None
        for batch in iterator:
            ids = batch.column("table_id").to_numpy()
            cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                wide = _wide(batch.slice(begin, end - begin))
                if ids[begin] != current:
                    if writer:
                        writer.close()
                    current = ids[begin]
                    name = f"table_id={current}/{uuid.uuid4().hex}.parquet"
                    system.create_dir(f"{root}/table_id={current}", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/{name}", wide.schema, filesystem=system)
                    files.append((int(current), name))
                writer.write_table(wide)
        if writer:
            writer.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        listed = sorted(file for message in messages if message for file in message.files)
        unfinished = f"{root}/_{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as out:
            out.write(json.dumps(listed).encode())
        system.move(unfinished, f"{root}/_tables.json")

    def abort(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        for message in messages:
            for _, name in message.files if message else ():
                system.delete_file(f"{root}/{name}")


@dataclass
class Files(InputPartition):
    files: list[tuple[int, str]]


class TableReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Files]:
        system, root = _open(self.path)
        with system.open_input_stream(f"{root}/_tables.json") as listed:
            files = json.loads(listed.read())
        return [Files(files[i : i + FILES_PER_TASK]) for i in range(0, len(files), FILES_PER_TASK)] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, root = _open(self.path)
        for table_id, name in partition.files:
            with pq.ParquetFile(f"{root}/{name}", filesystem=system) as file:
                for batch in file.iter_batches():
                    yield _long(table_id, pa.Table.from_batches([batch], file.schema_arrow))


class TypedTables(DataSource):
    """Tables below the folder ``path``; see the module for its rows."""

    @classmethod
    def name(cls) -> str:
        return "typed_tables"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> TableWriter:
        return TableWriter(self.options["path"])

    def reader(self, schema) -> TableReader:
        return TableReader(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TypedTables)
