"""Loading tables: append, checked replace, exactly-once slices, clear, SQL.

A ``Warehouse`` is a folder of Parquet tables that outlives the application.
Every load binds the incoming columns to the table's spec by position, writes
the conformed rows once as a new version folder and counts their NOT NULL and
length violations from that copy.  Publishing is one step for any number of
tables: a new numbered manifest, created only if no other writer took its
number, names the folders that make up each table.

* Replacing a table names the new version alone; appending adds it.
* A version may carry a slice name (a log day, a month, a stream's batch).
  Publishing the same slice again replaces its rows, so a repeated load changes
  nothing, and the manifest is at once the record of which log days are loaded.
* A correction rewrites only the versions that hold rows to be changed.

Readers see the old rows or the new ones; a failed or rejected load leaves the
previous rows in place.  Superseded versions stay on disk until
``remove_superseded_versions`` deletes the ones this warehouse wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import LoadRejected
from starmart.session import scratch_path
from starmart.specs import ColumnSpec, TableSpec, conform, violation_columns


@dataclass(frozen=True)
class Prepared:
    """Rows conformed to a spec and written as a version folder, with their rule counts."""

    spec: TableSpec
    rows: DataFrame
    violations: dict[tuple[str, str], int]
    path: str
    slice_name: str | None = None

    def report(self) -> list[tuple[str, str, str, int]]:
        return [(self.spec.name, col, rule, n) for (col, rule), n in self.violations.items()]


def reject_if_violated(prepared: Iterable[Prepared]) -> None:
    """Raise ``LoadRejected`` when any prepared table breaks a NOT NULL or length rule."""
    bad = [r for p in prepared for r in p.report() if r[3] > 0]
    if bad:
        detail = ", ".join(f"{t}.{c} {rule}: {n}" for t, c, rule, n in bad)
        raise LoadRejected(f"load rejected: {detail}")


class Warehouse:
    """A set of declared tables under one location, found again by any later application."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or scratch_path(spark, "warehouse")).rstrip("/")
        self._published: list[str] = []
        self._lock = threading.Lock()
        self._number, self._tables = self._latest_manifest()

    # -- manifests ---------------------------------------------------------

    def _file(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _manifest(self, number: int) -> str:
        return f"{self.location}/_manifests/{number:08d}.json"

    def _manifest_numbers(self) -> list[int]:
        folder, fs = self._file(f"{self.location}/_manifests")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n[:8]) for n in names if n.endswith(".json") and n[:8].isdigit())

    def _read_manifest(self, number: int) -> dict:
        """Per table: its schema, versions and covered days."""
        path, fs = self._file(self._manifest(number))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _latest_manifest(self) -> tuple[int, dict]:
        numbers = self._manifest_numbers()
        return (numbers[-1], self._read_manifest(numbers[-1])) if numbers else (0, {})

    def _commit(self, change: Callable[[dict], None]) -> None:
        """Apply ``change`` to the newest state and store it under the next free number."""
        with self._lock:
            while True:
                number, tables = self._latest_manifest()
                change(tables)
                draft, fs = self._file(f"{self.location}/_manifests/.{uuid.uuid4().hex}")
                out = fs.create(draft, False)
                out.write(bytearray(json.dumps(tables).encode()))
                out.close()
                target, _ = self._file(self._manifest(number + 1))
                try:
                    taken = fs.exists(target) or not fs.rename(draft, target)
                except Py4JJavaError:
                    taken = True
                if not taken:
                    self._number, self._tables = number + 1, tables
                    return
                fs.delete(draft, False)

    # -- tables ------------------------------------------------------------

    @staticmethod
    def _declared(tables: dict, spec: TableSpec) -> dict:
        return tables.setdefault(spec.name, {"schema": spec.schema.jsonValue(), "versions": [], "days": []})

    def create(self, *specs: TableSpec) -> None:
        """Declare tables that do not exist yet, without rows."""
        if any(s.name not in self._tables for s in specs):
            def declare(tables: dict) -> None:
                for spec in specs:
                    self._declared(tables, spec)
            self._commit(declare)

    def _versions(self, spec: TableSpec) -> list[dict]:
        return self._tables.get(spec.name, {}).get("versions", [])

    def _read(self, schema: T.StructType, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def table(self, spec: TableSpec) -> DataFrame:
        """The table's rows as last published by this warehouse or found on opening it."""
        return self._read(spec.schema, [v["path"] for v in self._versions(spec)])

    def slice(self, spec: TableSpec, name: str) -> DataFrame:
        """The rows that one slice's load produced; none once a correction has merged them with others."""
        return self._read(spec.schema, [v["path"] for v in self._versions(spec) if v["slice"] == name])

    def slices(self, spec: TableSpec) -> set[str]:
        """Names of the slices that make up the table."""
        return {v["slice"] for v in self._versions(spec) if v["slice"] is not None}

    def days(self, spec: TableSpec) -> set[dt.date]:
        """Log days the table already covers."""
        return {dt.date.fromisoformat(d) for d in self._tables.get(spec.name, {}).get("days", [])}

    def register_views(self) -> list[str]:
        """Name every table as a temporary view of the session, all from one published state.

        A view of the caller with a table's name is replaced.  Returns the names.
        """
        self._number, self._tables = self._latest_manifest()
        for name, table in self._tables.items():
            schema = T.StructType.fromJson(table["schema"])
            self._read(schema, [v["path"] for v in table["versions"]]).createOrReplaceTempView(name)
        return sorted(self._tables)

    def sql(self, select_sql: str) -> DataFrame:
        """The result of a SELECT that may name any table of the warehouse and any view of the session."""
        self.register_views()
        return self.spark.sql(select_sql)

    # -- loads -------------------------------------------------------------

    def prepare(self, spec: TableSpec, df: DataFrame, slice_name: str | None = None) -> Prepared:
        """Conform rows to the spec and write them as a new version folder.

        The spec's NOT NULL and length rules are then counted in one aggregate
        over the written version, which reads only the checked columns.
        """
        rows = conform(df, spec)
        if spec.sort_within:
            rows = rows.sortWithinPartitions(*spec.sort_within)
        path = f"{self.location}/{spec.name}/v-{uuid.uuid4().hex}"
        rows.write.mode("error").parquet(path)
        return self._checked(spec, path, slice_name)

    def _checked(self, spec: TableSpec, path: str, slice_name: str | None) -> Prepared:
        written = self.spark.read.schema(spec.schema).parquet(path)
        rules = violation_columns(spec)
        violations: dict[tuple[str, str], int] = {}
        if rules:
            counts = written.agg(*[F.count_if(pred).alias(f"v{i}")
                                   for i, (_, _, pred) in enumerate(rules)]).first()
            violations = {(col, rule): int(counts[f"v{i}"])
                          for i, (col, rule, _) in enumerate(rules)}
        return Prepared(spec, written, violations, path, slice_name)

    def prepare_slices(self, spec: TableSpec, df: DataFrame, by: str) -> list[Prepared]:
        """Write rows in one pass as one version folder per value of the text column ``by``.

        Each value names its slice.  Rows are dealt by value, and a value with
        many rows is written by several tasks.  ``by`` is one of the spec's
        columns, or a last column ``slice`` that is not stored with the rows.
        """
        path = f"{self.location}/{spec.name}/v-{uuid.uuid4().hex}"
        if by in spec.names:
            rows = conform(df, spec).withColumn("slice", F.col(by))
        else:
            rows = conform(df, replace(spec, columns=(*spec.columns, ColumnSpec(by, T.StringType()))))
        rows = rows.hint("rebalance", F.col("slice"))
        if spec.sort_within:
            rows = rows.sortWithinPartitions("slice", *spec.sort_within)
        (rows.write.mode("error").partitionBy("slice").parquet(path))
        folder, fs = self._file(path)
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
        return [self._checked(spec, f"{path}/{name}", name.removeprefix("slice=")) for name in names]

    def prepare_split(self, df: DataFrame, *specs: TableSpec) -> tuple[list[Prepared], DataFrame]:
        """Write the rows of several tables in one pass.

        ``df`` names each row's table in the column ``table_name`` and has the
        columns of all specs by name.  Returns a version per spec and the
        written rows, which keep any further columns.
        """
        path = f"{self.location}/{specs[0].name}/v-{uuid.uuid4().hex}"
        df.write.mode("error").partitionBy("table_name").parquet(path)
        versions = []
        for spec in specs:
            own = f"{path}/table_name={spec.name}"
            versions.append(self._checked(spec, own, None) if self._exists(own) else
                            self.prepare(spec, self.spark.createDataFrame([], spec.schema)))
        written = T.StructType([f for f in df.schema.fields if f.name != "table_name"]).add("table_name", "string")
        return versions, self.spark.read.schema(written).parquet(path)

    def publish(self, *appended: Prepared, replacing: Iterable[Prepared] = (), days: Iterable[dt.date] = (),
                dropping: Iterable[str] = (), only_new_days: bool = False) -> None:
        """Make prepared rows visible, all tables at once.

        ``appended`` versions join their tables' rows, or take the place of the
        same slice's.  ``replacing`` versions become their tables' only rows.
        ``dropping`` names version folders that leave their tables.  ``days``
        are recorded as covered by all these tables; with ``only_new_days``
        nothing is published if another writer covered one of them meanwhile.
        """
        covered, replacing, dropped = {d.isoformat() for d in days}, list(replacing), set(dropping)

        def change(tables: dict) -> None:
            named = {v["path"] for t in tables.values() for v in t["versions"]}
            if not dropped <= named:
                raise LoadRejected("another writer replaced rows that this load corrects")
            for table in tables.values():
                table["versions"] = [v for v in table["versions"] if v["path"] not in dropped]
            for p in replacing:
                self._declared(tables, p.spec).update(versions=[], days=[])
            for p in [*appended, *replacing]:
                table = self._declared(tables, p.spec)
                if only_new_days and p in appended and covered & set(table["days"]):
                    raise LoadRejected(f"another writer loaded days of {p.spec.name} meanwhile")
                kept = [v for v in table["versions"] if p.slice_name is None or v["slice"] != p.slice_name]
                table["versions"] = [*kept, {"path": p.path, "slice": p.slice_name}]
            for p in [*appended, *replacing]:
                tables[p.spec.name]["days"] = sorted(covered | set(tables[p.spec.name]["days"]))
        self._commit(change)
        self._published += [p.path for p in [*appended, *replacing]]

    def require_valid(self, *prepared: Prepared) -> None:
        """Raise ``LoadRejected`` when prepared rows break a rule, after deleting all of them."""
        try:
            reject_if_violated(prepared)
        except LoadRejected:
            for p in prepared:
                path, fs = self._file(p.path)
                fs.delete(path, True)
            raise

    def append(self, spec: TableSpec, df: DataFrame, validate: bool = True,
               slice_name: str | None = None, days: Iterable[dt.date] = ()) -> None:
        """Add rows without merging any; a named slice replaces its own earlier rows."""
        prepared = self.prepare(spec, df, slice_name)
        if validate:
            self.require_valid(prepared)
        self.publish(prepared, days=days)

    def replace(self, spec: TableSpec, df: DataFrame, validate: bool = True,
                days: Iterable[dt.date] = ()) -> None:
        """Replace all rows, only after the new rows were written and checked.

        ``days`` are the log days that the new rows cover; no other day counts as loaded afterwards.
        """
        prepared = self.prepare(spec, df)
        if validate:
            self.require_valid(prepared)
        self.publish(replacing=[prepared], days=days)

    def clear(self, spec: TableSpec) -> None:
        """Remove all rows and keep the table and its schema."""
        self._commit(lambda tables: self._declared(tables, spec).update(versions=[], days=[]))

    def load_sql(self, spec: TableSpec, select_sql: str, replace: bool = False) -> None:
        """Load any SELECT's result into a table, binding columns by position.

        The SELECT may read the warehouse's own tables by name, the target included.
        """
        df = self.sql(select_sql)
        if replace:
            self.replace(spec, df)
        else:
            self.append(spec, df)

    # -- corrections -------------------------------------------------------

    def versions_holding(self, spec: TableSpec, keys: DataFrame) -> list[str]:
        """Version folders with a row that agrees with one of ``keys`` on all of its columns."""
        paths = [v["path"] for v in self._versions(spec)]
        if not paths:
            return []
        rows = self.spark.read.schema(spec.schema).parquet(*paths).select(
            *keys.columns, F.col("_metadata.file_path").alias("_file"))
        files = rows.join(keys, keys.columns, "left_semi").select(F.regexp_replace("_file", "/[^/]*$", "")).distinct()
        found = {r[0].rsplit("/v-", 1)[-1] for r in files.collect()}
        return [p for p in paths if p.rsplit("/v-", 1)[-1] in found]

    def rows_in(self, spec: TableSpec, paths: Iterable[str]) -> DataFrame:
        """The rows of some version folders of a table."""
        return self._read(spec.schema, paths)

    def rows_outside(self, spec: TableSpec, paths: Iterable[str]) -> DataFrame:
        """The table's rows without those of some version folders."""
        left_out = set(paths)
        return self._read(spec.schema, [v["path"] for v in self._versions(spec) if v["path"] not in left_out])

    # -- old versions ------------------------------------------------------

    def superseded_versions(self) -> list[str]:
        """Version folders still on disk that some earlier state named and the newest does not."""
        numbers = self._manifest_numbers()
        states = [{v["path"] for t in self._read_manifest(n).values() for v in t["versions"]} for n in numbers]
        old = set().union(*states) - states[-1] if states else set()
        return sorted(path for path in old if self._exists(path))

    def _exists(self, path: str) -> bool:
        p, fs = self._file(path)
        return fs.exists(p)

    def remove_superseded_versions(self) -> list[str]:
        """Delete version folders that this object published and no table names any more.

        Call it when a job is done: DataFrames read earlier from a replaced
        version stop working once their files are gone.  Rows that are written
        but not published yet stay, and so do versions of other applications,
        which ``superseded_versions`` lists.  Returns the removed folders.
        """
        _, tables = self._latest_manifest()
        used = {v["path"] for t in tables.values() for v in t["versions"]}
        removed = []
        for path in self._published:
            if path not in used:
                p, fs = self._file(path)
                if fs.exists(p) and fs.delete(p, True):
                    removed.append(path)
        self._published = [p for p in self._published if p in used]
        return removed

    def count(self, spec: TableSpec) -> int:
        return self.table(spec).count()
