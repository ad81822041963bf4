"""Data rows of uploaded CSV and workbook files, in long form and as views.

Each catalogue file is parsed inside one task (``mapInPandas``) by this
package's byte-level readers, and emitted as cells ``(filename, row_number,
position, column_name, value)``, streamed out in bounded batches, so a large
file never builds one huge value. Per file a count row and, for CSV records
that are not UTF-8, a bad-record row are emitted beside the cells.

The contents come from the submitted bytes by submission id. The catalogue
side of that join is one row per stored file; adaptive execution broadcasts it
when it is small and shuffles otherwise.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..sources import csvtext, xlsx

ROW_SCHEMA = ("kind string, filename string, submission_id long, row_number long, position int, "
              "column_name string, value string")
CELL_COLUMNS = ["filename", "row_number", "position", "column_name", "value"]
BATCH_ROWS = 50000
# Threads defining views at once on the driver.
VIEW_THREADS = 8
# Views defined by one SQL script.
VIEWS_PER_SCRIPT = 50


ALL_KINDS = ("column", "cell", "bad", "count")


def parsed_table(fmt, content):
    """(header, iterator of (row_number, values or None)) or (None, None)."""
    if content is None:
        return None, None
    if fmt == "csv":
        head, records = csvtext.read_records(content)
        if not head.readable or not head.columns:
            return None, None
        return head.columns, ((r.row_number, r.values) for r in records)
    try:
        header, rows = xlsx.read_table(content)
    except xlsx.WorkbookError:
        return None, None
    if not header:
        return None, None
    return header, enumerate(rows, start=1)


def _parse_files(batches, want=ALL_KINDS):
    import pandas as pd

    cols = {k: [] for k in ("kind", "filename", "submission_id", "row_number", "position",
                            "column_name", "value")}
    sid = None

    def emit(kind, fn, row, pos, name, value):
        cols["kind"].append(kind)
        cols["filename"].append(fn)
        cols["submission_id"].append(sid)
        cols["row_number"].append(row)
        cols["position"].append(pos)
        cols["column_name"].append(name)
        cols["value"].append(value)

    def flush():
        out = pd.DataFrame(cols)
        for v in cols.values():
            v.clear()
        return out

    for pdf in batches:
        for fn, sid, fmt, content in zip(pdf["filename"], pdf["submission_id"], pdf["format"],
                                         pdf["content"]):
            header, records = parsed_table(fmt, content)
            if header is None:
                if "count" in want:
                    emit("count", fn, None, None, None, None)
                continue
            if "column" in want:
                for i, name in enumerate(header):
                    emit("column", fn, None, i + 1, name, None)
            n = 0
            for n, vals in records:
                if vals is None:
                    if "bad" in want:
                        emit("bad", fn, n, None, None, None)
                elif "cell" in want:
                    for i, name in enumerate(header):
                        emit("cell", fn, n, i + 1, name, vals[i] if i < len(vals) else None)
                if len(cols["kind"]) >= BATCH_ROWS:
                    yield flush()
            if "count" in want:
                emit("count", fn, n, None, None, None)
        yield flush()


def with_contents(files: DataFrame, uploaded: DataFrame) -> DataFrame:
    """``(filename, submission_id, format, content)`` of the named files."""
    fmt = F.when(names.is_csv(F.col("filename")), F.lit("csv")).otherwise(F.lit("workbook"))
    return (files.select("filename", "submission_id", fmt.alias("format"))
            .join(uploaded.select("submission_id", "content"), "submission_id", "left")
            .select("filename", "submission_id", "format", "content"))


def file_rows(files: DataFrame, uploaded: DataFrame, kinds: tuple[str, ...] = ALL_KINDS) -> DataFrame:
    """Header columns, cells, bad records and row counts of stored files.

    ``files`` names the stored files ``(filename, submission_id)``; their
    bytes come from ``uploaded`` by submission id. ``kind`` is 'column' (one
    per header name, with its position), 'cell', 'bad' (a CSV record that is
    not UTF-8; it keeps its row number) or 'count' (one per file; row_number
    is the number of data records, null when the header is unreadable or
    empty). The header is read by the same pass that reads the rows.
    ``kinds`` limits the kinds emitted (the file is parsed whole either way).
    """
    staged = with_contents(files, uploaded)
    want = tuple(kinds)
    return staged.mapInPandas(lambda batches: _parse_files(batches, want), ROW_SCHEMA)


def header_columns(rows: DataFrame) -> DataFrame:
    """``(filename, submission_id, position, column_name)`` of the parsed files."""
    return (rows.where(F.col("kind") == "column")
            .select("filename", "submission_id", "position", "column_name"))


def cells(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("kind") == "cell").select(*CELL_COLUMNS)


def bad_records(rows: DataFrame) -> DataFrame:
    """Per file: how many records were not UTF-8 and which ones."""
    return (rows.where(F.col("kind") == "bad").groupBy("filename")
            .agg(F.count(F.lit(1)).alias("n_bad"),
                 F.array_sort(F.collect_list("row_number")).alias("rows")))


def row_counts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("kind") == "count").select("filename", F.col("row_number").alias("n_rows"))


def table_view(cell_rows: DataFrame, filename: str, columns: list[str]) -> DataFrame:
    """One file's cells turned back into a table under its header names (text)."""
    mine = cell_rows.where(F.col("filename") == filename)
    wide = (mine.groupBy("row_number")
            .pivot("position", list(range(1, len(columns) + 1)))
            .agg(F.first("value")))
    return wide.select("row_number", *[F.col(f"`{i + 1}`").alias(c) for i, c in enumerate(columns)])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(spark: SparkSession, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Register one temporary view per table name of the stored files.

    ``files`` is ``(filename, table_name)``; ``rows`` are the parsed rows of
    :func:`file_rows`. A table name held by several files is refused (not
    registered). Each view is one SQL definition
    over a shared view of all cells, picking its file by submission id and
    its columns by position. Scripts define many views at once, which costs the
    driver less than a statement for each.
    The list of files is catalogue metadata (one row per file).
    Returns ``(table_name, filename, registered, reason)``.
    """
    base = f"sheetlake_cells_{uuid.uuid4().hex[:12]}"
    (rows.where(F.col("kind") == "cell")
     .select("submission_id", "row_number", "position", "value")
     .createOrReplaceTempView(base))
    heads = (header_columns(rows).groupBy("filename", "submission_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("h"))
             .select("filename", "submission_id", F.col("h.column_name").alias("columns")))
    meta = (files.select("filename", "table_name").join(heads, "filename", "left")
            .select("table_name", "filename", "submission_id", "columns").collect())
    holders: dict[str, list] = {}
    for r in meta:
        holders.setdefault(r.table_name, []).append(r)
    out = []
    todo = []
    for t, rs in sorted(holders.items()):
        if len(rs) > 1:
            out += [(t, r.filename, False, "table name held by several files") for r in rs]
        elif not rs[0].columns:
            out.append((t, rs[0].filename, False, "no readable header"))
        else:
            todo.append((t, rs[0]))

    def unlike_sql(item):
        # names that differ only in case cannot be columns of a SQL view;
        # the DataFrame form keeps them (Spark resolves them by position)
        t, r = item
        cells = rows.where(F.col("kind") == "cell")
        table_view(cells, r.filename, list(r.columns)).drop("row_number").createOrReplaceTempView(_quote(t))

    statements, others = [], []
    for t, r in todo:
        if len({c.lower() for c in r.columns}) < len(r.columns):
            others.append((t, r))
        else:
            picks = ", ".join(f"max(CASE WHEN position = {i + 1} THEN value END) AS {_quote(c)}"
                              for i, c in enumerate(r.columns))
            statements.append(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(t)} AS SELECT {picks} FROM {base} "
                              f"WHERE submission_id = {int(r.submission_id)} GROUP BY row_number;")
        out.append((t, r.filename, True, None))
    scripts = ["\n".join(["BEGIN", *statements[i:i + VIEWS_PER_SCRIPT], "END"]) for i in range(0, len(statements), VIEWS_PER_SCRIPT)]

    # a view definition is planning work on the driver; a few threads overlap it
    with ThreadPoolExecutor(max_workers=VIEW_THREADS) as pool:
        list(pool.map(spark.sql, scripts))
        list(pool.map(unlike_sql, others))
    return spark.createDataFrame(out, "table_name string, filename string, registered boolean, reason string")
