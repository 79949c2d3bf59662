"""Warehouse tables in a catalog database, written whole or not at all.

Every table is a view over the Parquet table that holds its current version.
``overwrite`` has Spark write a new version and then switches the view, so readers
see the old rows until all new ones are there.  ``append`` has Spark write into
partitions of the run's own, which the catalog lists once the job has committed.
A run is named by its token: one that stopped is written afresh under the same
token, and one that is complete is not written again.

The catalog says what a table holds.  A marker per table version and per complete
run is kept beside the data, from which a session with an empty catalog lists the
tables again; runs without a marker are left out.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ladle import schemas
from ladle.sources.jdbc import write_mode

#: The partition column that tells runs apart; tables don't show it.
RUN = "write_run"
#: Folders of markers: a table's versions, and the complete runs of a version.
VERSIONS, RUNS = "_versions", "_runs"
DROPPED = ".dropped"
#: The folder name of a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
LISTED_AT_ONCE = 1_000_000
#: Order tables are mostly ids in hexadecimal digits, which take half the space with this codec.
COMPRESSION = "zstd"
Hook = Callable[[str], None]


def _noop(_: str) -> None:
    return None


class FileSystem:
    """The Hadoop file system of a path, as Spark itself sees it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(path).getFileSystem(conf)
        self._io = jvm.org.apache.commons.io.IOUtils

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def touch(self, p: str) -> None:
        self._fs.create(self.path(p), True).close()

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.path(p)))

    def children_by_age(self, p: str) -> list[str]:
        """Names in a folder, those changed longest ago first."""
        found = self._fs.listStatus(self.path(p)) if self.exists(p) else []
        return [name for _, name in sorted((s.getModificationTime(), s.getPath().getName()) for s in found)]


class Warehouse:
    """A catalog database whose tables live below ``root/<database>.db``."""

    def __init__(self, spark: SparkSession, root: str, database: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.versions = f"{database}_versions"
        self.fmt = fmt
        self.fs = FileSystem(spark, self.root)

    # -- catalog ---------------------------------------------------------
    @property
    def location(self) -> str:
        return f"{self.root}/{self.database}.db"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _rows(self, version: str) -> str:
        return f"`{self.versions}`.`{version}`"

    def _path(self, table: str, version: str) -> str:
        return f"{self.location}/{table}/{version}"

    def ensure_database(self) -> None:
        """Create the database when it does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.versions}` LOCATION '{self.root}/{self.versions}.db'")

    def exists(self, table: str) -> bool:
        """True when the table is in the catalog or its folder holds a version of it."""
        return bool(self.spark.catalog.tableExists(self.name(table))) or self._recover(table)

    def list_tables(self) -> list[str]:
        """Lower-case names of the database's tables (temporary views excluded)."""
        self.ensure_database()
        for name in self.fs.children(self.location):
            if not name.startswith(("_", ".")):
                self.exists(name)
        return sorted(t.name.lower() for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        return self.spark.read.table(self.name(table))

    def recreate(self, table: str, schema: T.StructType) -> None:
        """Replace a table by an empty one with a declared schema."""
        self.overwrite(self.spark.createDataFrame([], schema), table)

    def _version(self, table: str) -> str:
        """The version that a table shows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('version')").first()["value"]

    def _create(self, table: str, version: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
        keys = ", ".join(f"`{c}`" for c in (RUN, *partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._rows(version)} ({schemas.ddl(schema)}, {RUN} string) "
            f"USING {self.fmt} OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({keys}) LOCATION '{self._path(table, version)}'"
        )

    def _show(self, table: str, version: str) -> None:
        """Let the table show a version, in one step of the catalog."""
        columns = ", ".join(f"`{c}`" for c in self.spark.read.table(self._rows(version)).columns if c != RUN)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} TBLPROPERTIES ('version' = '{version}') "
            f"AS SELECT {columns} FROM {self._rows(version)}"
        )

    def _publish(
        self,
        table: str,
        version: str,
        schema: T.StructType,
        partition_by: Sequence[str],
        kept: Sequence[str] = (),
        token: str | None = None,
    ) -> None:
        """Note the version beside the data, then show it."""
        about = {"schema": schema.jsonValue(), "partition_by": list(partition_by), "kept": list(kept), "token": token}
        text = json.dumps(about)
        self.fs.write_text(f"{self.location}/{table}/{VERSIONS}/{version}", text)
        self._show(table, version)

    def _about(self, table: str, version: str) -> dict:
        """What was noted about a version beside the data."""
        return dict(json.loads(self.fs.read_text(f"{self.location}/{table}/{VERSIONS}/{version}")))

    def _recover(self, table: str) -> bool:
        """List a table known only from its folder in the catalog; False when there is none."""
        noted = self.fs.children(f"{self.location}/{table}/{VERSIONS}")
        if not noted:
            return False
        version = noted[-1]
        about = self._about(table, version)
        self.ensure_database()
        self._create(table, version, T.StructType.fromJson(about["schema"]), about["partition_by"])
        self.spark.sql(f"ALTER TABLE {self._rows(version)} RECOVER PARTITIONS")
        complete = set(self.runs(table, version))
        found = self.spark.sql(f"SHOW PARTITIONS {self._rows(version)}").collect()
        for run in {_run_of(r.partition) for r in found} - complete:
            self._drop_run(version, run)
        self._list(table, version, about.get("kept", ()))
        self._show(table, version)
        return True

    def _list(self, table: str, version: str, kept: Sequence[str]) -> None:
        """Let a version list partitions that earlier versions wrote, where they are."""
        if kept:
            parts = (f"PARTITION ({_partition_spec(p)}) LOCATION '{self._path(table, _run_of(p))}/{p}'" for p in kept)
            self.spark.sql(f"ALTER TABLE {self._rows(version)} ADD IF NOT EXISTS {' '.join(parts)}")

    # -- runs ------------------------------------------------------------
    def runs(self, table: str, version: str | None = None) -> list[str]:
        """The complete runs that wrote a table's rows, oldest first."""
        noted = self.fs.children_by_age(f"{self._path(table, version or self._version(table))}/{RUNS}")
        return [run for run in noted if not run.endswith(DROPPED) and run + DROPPED not in noted]

    def _drop_run(self, version: str, run: str) -> None:
        """Take all partitions of a run off the catalog's list in one step."""
        listed = self.spark.sql(f"SHOW PARTITIONS {self._rows(version)} PARTITION ({RUN} = '{run}')").collect()
        if listed:
            parts = ", ".join(f"PARTITION ({_partition_spec(r.partition)})" for r in listed)
            self.spark.sql(f"ALTER TABLE {self._rows(version)} DROP IF EXISTS {parts}")

    def keep_latest_runs(self, table: str, keep: int) -> None:
        """Take the rows of all but the latest ``keep`` runs out of a table.

        Only the catalog changes: queries that still read the older files finish.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        version = self._version(table)
        for run in self.runs(table, version)[:-keep]:
            self._drop_run(version, run)
            self.fs.touch(f"{self._path(table, version)}/{RUNS}/{run}{DROPPED}")

    def _write_run(self, df: DataFrame, table: str, version: str, run: str) -> None:
        """Have Spark write a run's partitions, in place of what a stopped attempt left, and list them."""
        target = self.spark.catalog.listColumns(self._rows(version))
        keys = [c.name for c in target if c.isPartition and c.name != RUN]
        columns = [c.name for c in target if not c.isPartition] + keys
        into = ", ".join([f"{RUN} = '{run}'", *(f"`{c}`" for c in keys)])
        session = df.sparkSession
        # All partitions of the run are listed in one step.
        session.conf.set("spark.sql.addPartitionInBatch.size", LISTED_AT_ONCE)
        session.sql(f"INSERT OVERWRITE {self._rows(version)} PARTITION ({into}) SELECT * FROM {{rows}}", rows=df.select(*(f"`{c}`" for c in columns)))
        self.fs.touch(f"{self._path(table, version)}/{RUNS}/{run}")

    # -- writes ----------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str,
        partition_by: Sequence[str] = (),
        token: str | None = None,
        hook: Hook = _noop,
    ) -> None:
        """Overwrite or append, by mode name in any letter case."""
        if write_mode(mode) == "overwrite":
            self.overwrite(df, table, partition_by, hook)
        else:
            self.append(df, table, partition_by, token, hook)

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        hook: Hook = _noop,
        token: str | None = None,
    ) -> None:
        """Replace the whole table at once; partitions absent from ``df`` disappear.

        The files of the version before stay for queries that still read them.  A table that still
        shows just what was written under the same ``token`` isn't written again.
        """
        self.ensure_database()
        hook(f"overwrite:{table}")
        if token and self._holds(table, token):
            return
        version = _new_version()
        self._create(table, version, df.schema, partition_by)
        self._write_run(df, table, version, version)
        hook(f"written:{table}")
        self._publish(table, version, df.schema, partition_by, token=token)

    def _holds(self, table: str, token: str) -> bool:
        """True when a table shows just the rows that an overwrite under this token wrote."""
        if not self.exists(table):
            return False
        version = self._version(table)
        return self._about(table, version).get("token") == token and self.runs(table, version) == [version]

    def replaced(self, table: str, token: str) -> bool:
        """True when ``replace_partitions`` has completed under this token."""
        return self.fs.exists(f"{self.location}/{table}/{VERSIONS}/v{token}")

    def replace_partitions(
        self, df: DataFrame, table: str, key: str, values: Sequence[str | None], token: str, hook: Hook = _noop
    ) -> None:
        """Show ``df``'s rows in place of the partitions whose ``key`` is one of ``values``, all at once.

        All other partitions keep their files, which the new version lists where they are.  The table must
        have been written whole, partitioned by ``key`` alone, and tokens must sort after those before them.
        """
        hook(f"replace:{table}")
        gone = {f"{key}={NULL_FOLDER if value is None else value}" for value in values}
        listed = self.spark.sql(f"SHOW PARTITIONS {self._rows(self._version(table))}").collect()
        kept = [r.partition for r in listed if r.partition.partition("/")[2] not in gone]
        version = f"v{token}"
        self._create(table, version, df.schema, [key])
        self._write_run(df, table, version, version)
        self._list(table, version, kept)
        hook(f"written:{table}")
        self._publish(table, version, df.schema, [key], kept)

    def append(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        token: str | None = None,
        hook: Hook = _noop,
    ) -> None:
        """Add ``df``'s rows once per ``token``, all or nothing.

        ``partition_by`` shapes a new table.  ``df`` must not read the table itself; checkpoint it first.
        """
        self.ensure_database()
        hook(f"append:{table}")
        if not self.exists(table):
            version = _new_version()
            self._create(table, version, df.schema, partition_by)
            self._publish(table, version, df.schema, partition_by)
        version, run = self._version(table), token or uuid.uuid4().hex
        if not self.fs.exists(f"{self._path(table, version)}/{RUNS}/{run}"):
            self._write_run(df, table, version, run)
        hook(f"written:{table}")


def _run_of(listed: str) -> str:
    """The run that wrote a partition, as the catalog lists it."""
    return listed.split("/")[0].partition("=")[2]


def _partition_spec(listed: str) -> str:
    """A partition as the catalog lists it, ``a=1/b=2``, in the form that statements take."""
    pairs = (part.partition("=")[::2] for part in listed.split("/"))
    values = ((name, unquote(value).replace("\\", "\\\\").replace("'", "\\'")) for name, value in pairs)
    return ", ".join(f"`{name}` = " + ("null" if value == NULL_FOLDER else f"'{value}'") for name, value in values)


def new_token() -> str:
    """A name that sorts after those made earlier."""
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def _new_version() -> str:
    return f"v{new_token()}"
