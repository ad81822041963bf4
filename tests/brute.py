"""Plain-Python versions of the catalogue jobs, for checking the Spark jobs.

They read the input tables with DuckDB into Python rows and follow the rules
one row at a time, using the byte-level readers of this package (which are
tested on their own against fixed cases).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb

from sheetlake.sources import csvtext, xlsx

ACCEPTED = (".csv", ".xlsx", ".xls")


def rows(data_dir, table, cols="*"):
    con = duckdb.connect()
    cur = con.execute(f"select {cols} from read_parquet('{os.path.join(data_dir, table)}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def stored_name(fn):
    return fn.rsplit("/", 1)[-1]


def extension(name):
    i = name.rfind(".")
    if i <= 0 or i == len(name) - 1:
        return None
    return name[i:].lower()


def table_name(name):
    ext = extension(name)
    base = name[: name.rfind(".")] if ext is not None else name
    return base.lower().replace(" ", "_").replace("-", "_")


def header(name, content):
    """(readable, columns) by the extension of ``name``; None for other names."""
    ext = extension(name)
    if content is None or ext not in ACCEPTED:
        return None
    if ext == ".csv":
        h = csvtext.read_header(bytes(content))
        return h.readable, h.columns
    ok, cols, _ = xlsx.read_header(bytes(content))
    return ok, cols


def ingest(data_dir):
    out = {}
    for r in rows(data_dir, "uploaded_files"):
        fn = r["filename"]
        sn = stored_name(fn)
        ext = extension(sn)
        size = r["size_bytes"] if r["size_bytes"] is not None else (
            len(r["content"]) if r["content"] is not None else None)
        if ext not in ACCEPTED:
            status, msg = "rejected", f"Invalid file type: {fn}"
        elif size is not None and size > 104857600:
            status, msg = "rejected", f"File too large: {fn}"
        elif r["content"] is None:
            status, msg = "failed", f"Failed to process: {fn}"
        else:
            status, msg = "accepted", None
        cols = None
        if status == "accepted":
            ok, cols = header(sn, r["content"])
        out[r["submission_id"]] = dict(submission_id=r["submission_id"], batch_id=r["batch_id"],
                                       stored_name=sn, table_name=table_name(sn), status=status,
                                       message=msg, columns=cols)
    return out


def last_events(events):
    by_id = {e["event_id"]: e for e in events}
    last = {}
    for e in by_id.values():
        k = (e["event_ts"], e["seq"], e["event_id"])
        cur = last.get(e["filename"])
        if cur is None or k > (cur["event_ts"], cur["seq"], cur["event_id"]):
            last[e["filename"]] = e
    return last


def catalog(data_dir, moment=None):
    events = rows(data_dir, "folder_events")
    if moment is not None:
        events = [e for e in events if e["event_ts"] <= moment]
    uploads = {r["submission_id"]: r for r in rows(data_dir, "uploaded_files")}
    out = {}
    for fn, e in last_events(events).items():
        if e["op"] != "put" or extension(fn) not in ACCEPTED:
            continue
        up = uploads.get(e["submission_id"])
        h = header(stored_name(up["filename"]), up["content"]) if up is not None else None
        cols = h[1] if h and h[0] else []
        out[fn] = dict(filename=fn, table_name=table_name(fn), size=e["size_bytes"], modified=e["event_ts"],
                       submission_id=e["submission_id"], columns=cols, n_columns=len(cols))
    return out


def catalog_rows(data_dir, kinds=(".csv", ".xlsx", ".xls")):
    """Cells and counts of catalogue files: ({(file,row,pos): (name, value)}, {file: n_rows})."""
    cat = catalog(data_dir)
    uploads = {r["submission_id"]: r for r in rows(data_dir, "uploaded_files")}
    cells, counts = {}, {}
    for fn, c in cat.items():
        if extension(fn) not in kinds:
            continue
        up = uploads.get(c["submission_id"])
        cols = c["columns"]
        if not cols or up is None or up["content"] is None:
            counts[fn] = None
            continue
        data = bytes(up["content"])
        if extension(fn) == ".csv":
            _, recs = csvtext.read_records(data)
            n = 0
            for rec in recs:
                n = rec.row_number
                if rec.values is None:
                    continue
                for i, name in enumerate(cols):
                    cells[(fn, n, i + 1)] = (name, rec.values[i] if i < len(rec.values) else None)
            counts[fn] = n
        else:
            try:
                _, data_rows = xlsx.read_table(data)
            except xlsx.WorkbookError:
                counts[fn] = None
                continue
            for n, r in enumerate(data_rows, start=1):
                for i, name in enumerate(cols):
                    cells[(fn, n, i + 1)] = (name, r[i])
            counts[fn] = len(data_rows)
    return cells, counts


def as_of_moment():
    return dt.datetime(2025, 1, 1)
