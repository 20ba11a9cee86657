"""Warehouse tables on any Spark file system, with safe replacement.

Parquet has no row-level DML, and overwriting a folder that the same plan
reads destroys it.  So every write lands in a new, uniquely named segment
folder, and a table's current content is the list of segments named by its
latest commit record.  Commit records live in an append-only log, a folder
of small JSON files written by the driver, one per commit; a commit appears
completely or not at all, so a load that dies after writing its segment
leaves the table unchanged.

The same log carries the control rows (watermarks per incremental target)
and the audit rows (procedure, action, object, UTC time, rows), so a load
costs one data write plus one small log write, and the control row is only
ever recorded after the data it describes.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pyarrow.fs as pafs

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.session import qualified

CONTROL_COLUMNS = ["table_name", "last_processed_id", "last_run_status", "last_run_timestamp", "last_processed_date",
                   "last_modified_timestamp", "error_message"]
CONTROL_DDL = (
    "table_name string, last_processed_id bigint, last_run_status string, last_run_timestamp timestamp_ntz, "
    "last_processed_date date, last_modified_timestamp timestamp_ntz, error_message string"
)
AUDIT_COLUMNS = ["procedure_name", "action_name", "object_name", "execution_datetime", "affected_row_number",
                 "layer", "status", "message"]
AUDIT_DDL = (
    "procedure_name string, action_name string, object_name string, execution_datetime timestamp_ntz, "
    "affected_row_number bigint, layer string, status string, message string"
)


_DATETIME_FIELDS = {"last_run_timestamp", "last_modified_timestamp", "execution_datetime"}
_DATE_FIELDS = {"last_processed_date"}


def _encode(rec: dict) -> dict:
    return {k: (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v) for k, v in rec.items()}


def _decode(rec: dict) -> dict:
    out = dict(rec)
    for k in _DATETIME_FIELDS & out.keys():
        if out[k] is not None:
            out[k] = dt.datetime.fromisoformat(out[k])
    for k in _DATE_FIELDS & out.keys():
        if out[k] is not None:
            out[k] = dt.date.fromisoformat(out[k])
    return out


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """A set of named tables under one root folder.

    One writer at a time is assumed (a load job).  Readers see the last
    committed version of each table.  ``new=True`` starts an empty warehouse
    in a folder known not to exist yet, without looking for a log.
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = qualified(spark, root).rstrip("/")
        self._tables: dict[str, list[str]] = {}
        self._max_keys: dict[str, int | None] = {}
        self._batches: dict[tuple[str, str], int] = {}
        self._months: dict[str, list] = {}
        self._schemas: dict[str, str] = {}
        self._control: dict[str, dict] = {}
        self._audit: list[dict] = []
        self._seq = 0
        # Optional callback run before a successful control-row commit with
        # the target names; monitoring can use it, and an exception raised
        # there leaves the data written but the watermarks unmoved.
        self.before_state = None
        if not new:
            self._load_log()

    # -- commit log ----------------------------------------------------------------
    # One small JSON file per commit, named by a zero-padded sequence number,
    # written by the driver through pyarrow's file systems (local, HDFS, S3,
    # GCS): written under a temporary name and renamed, or put as one object
    # where the store has no rename.  Readers list the folder and apply the
    # commits in order.
    def _fs(self):
        if not hasattr(self, "_filesystem"):
            uri = self.root
            if uri.startswith("file:") and not uri.startswith("file://"):
                uri = "file://" + uri[len("file:"):]
            self._filesystem, self._fs_root = pafs.FileSystem.from_uri(uri)
        return self._filesystem, self._fs_root

    def _load_log(self) -> None:
        fs, root = self._fs()
        info = fs.get_file_info(pafs.FileSelector(f"{root}/_log", allow_not_found=True))
        names = sorted(i.path for i in info if i.is_file and i.path.endswith(".json"))
        for path in names:
            with fs.open_input_stream(path) as fh:
                for line in fh.read().decode("utf-8").splitlines():
                    if line.strip():
                        self._apply(_decode(json.loads(line)))

    def _apply(self, rec: dict) -> None:
        self._seq = max(self._seq, rec["seq"])
        if rec["kind"] == "table":
            self._tables[rec["table_name"]] = list(rec["segments"])
            self._months[rec["table_name"]] = list(rec.get("months") or [None] * len(rec["segments"]))
            if rec.get("schema"):
                self._schemas[rec["table_name"]] = rec["schema"]
            self._max_keys[rec["table_name"]] = rec.get("max_key")
            if rec.get("batch_id") is not None:
                self._batches[rec["table_name"], rec.get("stream") or ""] = rec["batch_id"]
        elif rec["kind"] == "state":
            self._control[rec["table_name"]] = {c: rec.get(c) for c in CONTROL_COLUMNS}
        elif rec["kind"] == "audit":
            self._audit.append({c: rec.get(c) for c in AUDIT_COLUMNS})

    def _commit(self, records: list[dict]) -> None:
        """Append one commit holding ``records`` to the log, then apply them."""
        fs, root = self._fs()
        seq = self._seq + 1
        stamped = [dict(rec, seq=seq) for rec in records]
        body = "\n".join(json.dumps(_encode(r)) for r in stamped).encode("utf-8")
        fs.create_dir(f"{root}/_log", recursive=True)
        final = f"{root}/_log/{seq:020d}.json"
        if fs.type_name in ("s3", "gcs"):
            with fs.open_output_stream(final) as out:
                out.write(body)
        else:
            temp = f"{root}/_log/.{seq:020d}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(temp) as out:
                out.write(body)
            fs.move(temp, final)
        for rec in stamped:
            self._apply(rec)

    @staticmethod
    def _audit_record(procedure: str, action: str, obj: str, rows: int, layer: str = "dw", status: str = "SUCCESS",
                      message: str | None = None) -> dict:
        return {"kind": "audit", "procedure_name": procedure, "action_name": action, "object_name": obj,
                "execution_datetime": _utcnow(), "affected_row_number": int(rows), "layer": layer,
                "status": status, "message": message}

    # -- tables ------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self._tables or name in ("etl_control", "etl_log")

    def loaded(self, name: str) -> bool:
        """Whether a load of the table has been committed, beyond the rows it is initialised with."""
        return any(r["object_name"] == name and r["procedure_name"] == f"load_{name}" and r["status"] == "SUCCESS" for r in self._audit)

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        if name == "etl_control":
            return self.spark.createDataFrame([tuple(r.get(c) for c in CONTROL_COLUMNS) for r in self._control.values()],
                                              CONTROL_DDL)
        if name == "etl_log":
            return self.spark.createDataFrame([tuple(r.get(c) for c in AUDIT_COLUMNS) for r in self._audit], AUDIT_DDL)
        if name not in self._tables:
            raise KeyError(f"table {name} does not exist in {self.root}")
        return self._read_segments(name, self._tables[name])

    def read_months(self, name: str, first: int | None = None, last: int | None = None) -> DataFrame:
        """Only the month segments of a month-partitioned table whose month
        (yyyyMM) lies in ``[first, last]``; segments without a month are
        always read."""
        picked = [p for p, m in zip(self._tables[name], self._months[name])
                  if m is None or ((first is None or m >= first) and (last is None or m <= last))]
        return self._read_segments(name, picked)

    def _read_segments(self, name: str, paths: list[str]) -> DataFrame:
        schema = self._schemas.get(name)
        if schema is not None:
            struct = StructType.fromJson(json.loads(schema))
            if not paths:
                return self.spark.createDataFrame([], struct)
            return self.spark.read.schema(struct).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def read_or(self, name: str, ddl: str) -> DataFrame:
        """The table, or an empty frame with the given schema if absent."""
        if name in self._tables:
            return self.read(name)
        return self.spark.createDataFrame([], ddl)

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def max_key(self, name: str) -> int | None:
        """Largest positive surrogate key of a table written with ``key_col``
        (recorded at write time), or None when unknown."""
        return self._max_keys.get(name)

    def write(self, name: str, df: DataFrame, mode: str = "overwrite", sort_by: list[str] | None = None,
              key_col: str | None = None, audit: dict | None = None, batch_id: int | None = None, stream: str = "",
              observe: dict | None = None, month_col: str | None = None, keep: list | None = None) -> int:
        """Write ``df`` as a new segment and commit it; returns rows written.

        ``overwrite`` replaces the table, ``append`` adds the segment.  Rows
        (and the largest positive ``key_col``) are counted while writing.
        ``sort_by`` sorts rows within files so Parquet statistics can skip
        files on later range filters.  ``audit`` (procedure, action, layer)
        adds an audit row for the written rows to the same commit.
        ``batch_id`` records the batch of ``stream`` that the write belongs to,
        committed atomically with the data (see :meth:`last_batch`).  ``observe`` maps
        names to aggregate expressions computed during the write; their values
        are left in :attr:`last_metrics`.  ``month_col`` (a yyyyMMdd integer
        column) splits the segment into one folder per month, recorded
        separately, so later loads can read or replace single months.
        ``keep`` lists (segment, month) pairs of the current table that an
        overwrite keeps alongside the new segment.
        """
        segment = f"{self.root}/{name}/seg-{uuid.uuid4().hex}"
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if key_col:
            metrics.append(F.max(F.when(F.col(key_col) > 0, F.col(key_col))).alias("max_key"))
        for alias, expr in (observe or {}).items():
            metrics.append(expr.alias(alias))
        out = df
        if month_col:
            out = out.withColumn("month_key", (F.col(month_col) / 100).cast("int"))
            # One entry per month written: bounded by the calendar's months.
            metrics.append(F.collect_set("month_key").alias("_months"))
            metrics.append(F.count_if(F.col("month_key").isNull()).alias("_null_months"))
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.observe(obs, *metrics).write.mode("errorifexists")
        (writer.partitionBy("month_key") if month_col else writer).parquet(segment)
        stats = obs.get
        self.last_metrics = dict(stats)
        rows = int(stats.get("rows") or 0)
        if month_col:
            months = sorted(stats.get("_months") or [])
            new_segments = [f"{segment}/month_key={m}" for m in months]
            new_months = list(months)
            if stats.get("_null_months"):
                new_segments.append(f"{segment}/month_key=__HIVE_DEFAULT_PARTITION__")
                new_months.append(None)
        else:
            new_segments, new_months = [segment], [None]
        if mode == "overwrite":
            kept = list(keep or [])
        else:
            kept = list(zip(self._tables.get(name, []), self._months.get(name, [])))
        segments = [p for p, _ in kept] + new_segments
        months_all = [m for _, m in kept] + new_months
        max_key = None
        if key_col:
            previous = self._max_keys.get(name) if (mode == "append" or keep) else None
            candidates = [v for v in (stats.get("max_key"), previous) if v is not None]
            max_key = int(max(candidates)) if candidates else 0
        records = [{"kind": "table", "table_name": name, "segments": segments, "months": months_all,
                    "schema": df.schema.json(), "max_key": max_key,
                    "batch_id": batch_id, "stream": stream}]
        if audit is not None:
            records.append(self._audit_record(audit.get("procedure", f"load_{name}"), audit.get("action", "INSERT"),
                                              name, audit.get("rows", rows), audit.get("layer", "dw")))
        self._commit(records)
        return rows

    def replace_days(self, name: str, rows: DataFrame, day_col: str, lo: int, hi: int, **write_options) -> int:
        """Replace the inclusive yyyyMMdd range ``[lo, hi]`` of a
        month-partitioned table with ``rows`` (which should lie in the range).

        Only the months the range touches are rewritten: their rows outside
        the range are carried over into the new month segments, and every
        other month segment is kept as it is.  Days of the range that get no
        new rows end up empty.  Returns the rows written.
        """
        first, last = lo // 100, hi // 100
        pairs = list(zip(self._tables.get(name, []), self._months.get(name, [])))
        touched = [p for p, m in pairs if m is None or first <= m <= last]
        keep = [(p, m) for p, m in pairs if m is not None and not first <= m <= last]
        if touched:
            carried = self._read_segments(name, touched).where(~F.col(day_col).between(lo, hi))
            rows = carried.unionByName(rows.select(*carried.columns))
        return self.write(name, rows, mode="overwrite", month_col=day_col, keep=keep, **write_options)

    def last_batch(self, name: str, stream: str = "") -> int:
        """The last batch that a stream committed into a table (-1 if none); a
        replayed batch at or below it is not written again, which makes stream
        sinks exactly-once.  Every stream counts its own batches."""
        return self._batches.get((name, stream), -1)

    def other_streams(self, name: str, stream: str) -> bool:
        """Whether anything but ``stream`` has written to an existing table."""
        return name in self._tables and any(n == name and s != stream for n, s in self._batches)

    def checkpoint(self, df: DataFrame, name: str = "work") -> DataFrame:
        """Materialise an intermediate result in the store and read it back,
        which cuts its lineage without a machine-local folder."""
        path = f"{self.root}/_work/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # -- control rows (watermarks) ---------------------------------------------------
    def get_state(self, target: str) -> dict | None:
        """The control row of an incremental target, or None before its first run."""
        row = self._control.get(target)
        return dict(row) if row else None

    def _state_record(self, target: str, status: str, error: str | None, fields: dict) -> dict:
        row = dict(self._control.get(target) or {"table_name": target, "last_processed_id": 0})
        row.update(fields)
        row.update(table_name=target, last_run_status=status, error_message=error, last_run_timestamp=_utcnow())
        if row.get("last_processed_id") is None:
            row["last_processed_id"] = 0
        return dict(row, kind="state")

    def set_state(self, target: str, status: str = "SUCCESS", error: str | None = None,
                  audit: list[dict] | None = None, **fields) -> None:
        """Store a target's control row; called only after its data write.
        Audit rows given as keyword dicts are committed with it."""
        self.set_states({target: fields}, status, error, audit)

    def set_states(self, states: dict[str, dict], status: str = "SUCCESS", error: str | None = None,
                   audit: list[dict] | None = None) -> None:
        """Store several control rows (and audit rows) in one commit."""
        if self.before_state is not None and status == "SUCCESS":
            self.before_state(list(states))
        records = [self._state_record(t, status, error, f) for t, f in states.items()]
        records += [self._audit_record(**a) for a in audit or []]
        self._commit(records)

    def key_start(self, name: str, key_col: str) -> int:
        """Where new surrogate keys of a table start: its largest positive key,
        0 for a new table."""
        if name not in self._tables:
            return 0
        known = self._max_keys.get(name)
        if known is not None:
            return int(known)
        row = self.read(name).agg(F.max(F.when(F.col(key_col) > 0, F.col(key_col))).alias("m")).collect()[0]
        return int(row["m"] or 0)

    def mark_failed(self, target: str, error: str, procedure: str | None = None) -> None:
        """Record a failed run (audit row and control status) without moving
        the target's watermarks."""
        current = self.get_state(target) or {}
        keep = {k: v for k, v in current.items()
                if k not in ("table_name", "last_run_status", "error_message", "last_run_timestamp")}
        failure = {"procedure": procedure or f"load_{target}", "action": "FAILED", "obj": target, "rows": 0,
                   "status": "FAILED", "message": error}
        self.set_state(target, status="FAILED", error=error, audit=[failure], **keep)

    # -- audit log --------------------------------------------------------------------
    def audit(self, procedure: str, action: str, obj: str, rows: int, layer: str = "dw",
              status: str = "SUCCESS", message: str | None = None) -> None:
        """Append one audit row on its own."""
        self._commit([self._audit_record(procedure, action, obj, rows, layer, status, message)])
