"""``workbook`` format: a Python Data Source reading and writing .xlsx files.

Reading: one input partition per workbook file under the path; the first
sheet's first filled row is the header; values are cast to the given schema
(columns matched by header name), or read as text when no schema is given.
Options: ``sheet`` reads the sheet of that name instead of the first;
``header`` = ``false`` reads every filled row as data and matches the
schema's columns by position.

Writing: each task writes its rows as one or more workbooks (one sheet, header
row, at most 1,048,575 data rows each) under a name unique to the task, first
as ``.inprogress`` and renamed to ``.xlsx`` when the whole job commits; an
aborted job removes the files its tasks wrote. Writing into a folder that
already holds workbooks is refused.

Files are reached through ``pyarrow.fs``, so local, HDFS and object-store
paths work alike.

Usage::

    spark.dataSource.register(WorkbookDataSource)
    df.write.format("workbook").save(path)
    spark.read.format("workbook").schema(schema).load(path)
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType)

from . import xlsx

SUFFIX = ".xlsx"
PENDING = ".inprogress"


def _fs(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), path


def _list_workbooks(path: str) -> list[str]:
    from pyarrow import fs
    filesystem, root = _fs(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.File:
        return [root]
    sel = fs.FileSelector(root, recursive=False, allow_not_found=True)
    return sorted(i.path for i in filesystem.get_file_info(sel)
                  if i.type == fs.FileType.File and i.path.lower().endswith(SUFFIX))


def _cast(text, dt):
    if text is None:
        return None
    if isinstance(dt, StringType):
        return text
    if isinstance(dt, (LongType, IntegerType, ShortType)):
        try:
            return int(text)
        except ValueError:
            f = float(text)
            return int(f) if f == int(f) else None
    if isinstance(dt, (DoubleType, FloatType)):
        return float(text)
    if isinstance(dt, BooleanType):
        return text.strip().lower() in ("true", "1")
    return text


@dataclass
class _File(InputPartition):
    path: str


class WorkbookReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, sheet: str | None = None, header: bool = True):
        self.path = path
        self.schema = schema
        self.sheet = sheet
        self.header = header

    def partitions(self):
        return [_File(p) for p in _list_workbooks(self.path)]

    def read(self, partition):
        filesystem, _ = _fs(self.path)
        with filesystem.open_input_file(partition.path) as f:
            data = f.read()
        if self.header:
            columns, rows = xlsx.read_table(data, self.sheet)
            where = {c: i for i, c in enumerate(columns)}
            picks = [(where.get(f.name), f.dataType) for f in self.schema.fields]
        else:
            _, rows = xlsx.read_table(data, self.sheet, header=False, width=len(self.schema.fields))
            picks = [(i, f.dataType) for i, f in enumerate(self.schema.fields)]
        for r in rows:
            yield tuple(_cast(r[i], dt) if i is not None else None for i, dt in picks)


@dataclass
class _Written(WriterCommitMessage):
    files: list


class WorkbookWriter(DataSourceWriter):
    def __init__(self, path: str, schema: StructType, sheet: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self.sheet = sheet

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        tag = uuid.uuid4().hex[:12]
        filesystem, root = _fs(self.path)
        filesystem.create_dir(root, recursive=True)
        names = [f.name for f in self.schema.fields]
        written = []
        it = iter(iterator)
        chunk = 0
        while True:
            first = next(it, None)
            if first is None and chunk > 0:
                break
            target = f"{root}/part-{part:05d}-{tag}-{chunk:03d}{SUFFIX}{PENDING}"
            rows = _take(it, first, xlsx.SHEET_ROW_LIMIT - 1)
            with filesystem.open_output_stream(target) as out:
                xlsx.write_workbook(out, names, rows, self.sheet)
            written.append(target)
            chunk += 1
            if first is None or rows.exhausted:
                break
        return _Written(written)

    def commit(self, messages):
        filesystem, _ = _fs(self.path)
        for m in messages:
            for p in m.files:
                filesystem.move(p, p[: -len(PENDING)])

    def abort(self, messages):
        filesystem, _ = _fs(self.path)
        for m in messages or []:
            if m is None:
                continue
            for p in m.files:
                filesystem.delete_file(p)


class _take:
    """Up to ``limit`` rows: ``first`` then more from ``it``; notes exhaustion."""

    def __init__(self, it, first, limit):
        self.it, self.first, self.limit = it, first, limit
        self.exhausted = False

    def __iter__(self):
        if self.first is None:
            self.exhausted = True
            return
        yield tuple(self.first)
        n = 1
        while n < self.limit:
            r = next(self.it, None)
            if r is None:
                self.exhausted = True
                return
            yield tuple(r)
            n += 1


class WorkbookDataSource(DataSource):
    """Spark data source for .xlsx workbooks (format name ``workbook``)."""

    @classmethod
    def name(cls):
        return "workbook"

    def schema(self):
        files = _list_workbooks(self.options["path"])
        if not files:
            raise ValueError(f"no workbooks under {self.options['path']}")
        filesystem, _ = _fs(self.options["path"])
        with filesystem.open_input_file(files[0]) as f:
            data = f.read()
        try:
            for _, cells in xlsx.iter_rows(data, self.options.get("sheet")):
                if str(self.options.get("header", "true")).lower() == "false":
                    return StructType([StructField(f"_c{i}", StringType()) for i in range(max(cells) + 1)])
                return StructType([StructField(c, StringType()) for c in xlsx.header_from_cells(cells)])
        except xlsx.WorkbookError as e:
            raise ValueError(str(e)) from e
        return StructType([])

    def reader(self, schema):
        header = str(self.options.get("header", "true")).lower() != "false"
        return WorkbookReader(self.options["path"], schema, self.options.get("sheet"), header)

    def writer(self, schema, overwrite):
        path = self.options["path"]
        if overwrite:
            raise ValueError("the workbook writer does not replace files; write to a new folder")
        if _exists(path) and _list_workbooks(path):
            raise ValueError(f"{path} already holds workbooks")
        return WorkbookWriter(path, schema, self.options.get("sheet", "Sheet1"))


def _exists(path: str) -> bool:
    from pyarrow import fs
    filesystem, root = _fs(path)
    return filesystem.get_file_info(root).type != fs.FileType.NotFound


def register(spark) -> None:
    """Make the ``workbook`` format known to a session."""
    spark.dataSource.register(WorkbookDataSource)
