"""All-or-nothing table replacement and the job workspace.

A table is a name in the Spark catalog pointing at a Parquet folder. To
replace it, the new rows are written to a fresh, never-used folder; only
after that write has committed is the table switched to the new folder
(``ALTER TABLE ... SET LOCATION``). Readers therefore see the old rows or the
new rows, never a mix, and a failed write leaves the table untouched. The
source may be the table being replaced, because its files are never
overwritten. Old folders are kept; expiring them is an operator's decision.

Folders are numbered, and Spark marks each with ``_SUCCESS`` once its write has
committed. The newest marked folder is therefore the table's current version
for every process that opens the same root, whatever its catalog remembers.
One process at a time may write under a root.

The workspace root comes from the caller or from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage. Only when it is unset
    and the session runs in local mode (tests, a laptop) is a private folder
    created and the setting filled in.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="meteoloom-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write has committed, ordered by their last name."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted((status.getPath().getParent().toString() for status in found or []), key=lambda path: path.rsplit("/", 1)[1])


def new_workspace(spark: SparkSession, job: str) -> "Warehouse":
    """A fresh namespace for one job run under the workspace root."""
    run = uuid.uuid4().hex[:12]
    return Warehouse(spark, f"{workspace_root(spark)}/meteoloom/{job}-{run}", f"mlm_{job}_{run}")


class Warehouse:
    """Named tables under one root folder, each replaced all or nothing.

    Opening a root that an earlier process wrote to brings back its Parquet
    tables as they were last published.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "meteoloom"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # The database's own folder lives in the workspace too, never in a
        # machine-local default warehouse folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")
        self._numbers: dict[str, int] = {}
        for name, path in self._published().items():
            self._switch(name, path, "parquet", {}, spark.read.parquet(path).schema)

    def _published(self) -> dict[str, str]:
        """Each table's newest committed Parquet folder under the root."""
        newest = {}
        for path in committed_folders(self.spark, f"{self.root}/*/v-*.parquet"):
            _, name, version = path.rsplit("/", 2)
            newest[name] = path
            self._numbers[name] = int(version.split("-")[1])
        return newest

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def fresh_path(self, name: str, fmt: str) -> str:
        self._numbers[name] = self._numbers.get(name, 0) + 1
        return f"{self.root}/{name}/v-{self._numbers[name]:010d}-{uuid.uuid4().hex}.{fmt}"

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
        """Write ``df`` to a fresh folder, then switch table ``name`` to it.

        Returns the table as now published. If the write raises, the table
        keeps its previous folder and the error propagates.
        """
        path = self.fresh_path(name, fmt)
        df.write.format(fmt).options(**options).mode("errorifexists").save(path)
        self._switch(name, path, fmt, options, df.schema)
        return self.table(name)

    def attach(self, name: str, path: str, schema, fmt: str = "parquet") -> DataFrame:
        """Point table ``name`` at existing data (read-only use; nothing is copied)."""
        self._switch(name, path, fmt, {}, schema)
        return self.table(name)

    def _switch(self, name: str, path: str, fmt: str, options: dict, schema) -> None:
        """Point the catalog table at ``path``; with other columns than before it is registered anew."""
        columns = [(f.name, f.dataType.simpleString()) for f in schema]
        if self.exists(name) and columns == [(f.name, f.dataType.simpleString()) for f in self.table(name).schema]:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        else:
            # The tables are external: dropping one removes its entry, not its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.catalog.createTable(f"{self.database}.{name}", path=path, source=fmt, schema=schema, **options)
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose ``df`` without storing it; each reader re-evaluates it."""
        df.createOrReplaceTempView(f"{self.database}_{name}")
        return self.spark.table(f"{self.database}_{name}")
