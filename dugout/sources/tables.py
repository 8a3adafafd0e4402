"""Raw input tables and the platform's stored tables.

Raw inputs are one Parquet dataset per name inside a folder. Stored tables
(team, ballpark, player, game, pitch, scores, widget_metrics, decision logs)
live in a :class:`TableStore`: each write lands in a new version folder and a
small pointer file names the current one. A job can therefore read a table and
write its next version in one plan, a failed write never damages the current
version, and rerunning a step simply writes another version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "ftp_listing", "object_events", "pitch_rows", "positioning_rows", "seed_docs",
    "scoreboard_feeds", "season_snapshots", "widget_launches", "web_sessions",
    "token_requests",
)

#: Table that names the published runs.
VERSIONS = "versions"


def raw_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw input table; column pruning and filters reach the scan."""
    return spark.read.parquet(raw_path(folder, name))


class TableStore:
    """Stored tables under one root folder, versioned by run number.

    * ``write(df, name, run)`` writes the table's state after run ``run`` to
      its own folder; a retried run overwrites its own folder and nothing
      else, and ``read(name, before=run)`` gives the state the run started from.
    * ``write_run_partition`` appends a run's slice of a log-like table
      (rejects, file summaries) as partition ``run=<n>``; a retry replaces it.
    * ``write_dates`` writes only the partitions of a large table (the pitch
      table) that a run touched; ``read_dates`` takes each from its last run.
    * ``publish`` makes all tables of a finished run visible together:
      ``version`` reads every table as one published run left it.

    The root should be a shared folder (for example below
    ``spark.checkpoint.dir``) that every executor can reach.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _children(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]

    def _complete(self, path: str) -> bool:
        fs, jpath = self._fs(os.path.join(path, "_SUCCESS"))
        return bool(fs.exists(jpath))

    def versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(self.path(name)):
            if child.startswith("r") and child[1:].isdigit() and self._complete(os.path.join(self.path(name), child)):
                out.append(int(child[1:]))
        return sorted(out)

    def latest_run(self, name: str, before: int | None = None) -> int | None:
        # Mostly the run before wrote the table, and the other versions need not be listed.
        if before and self._complete(os.path.join(self.path(name), f"r{before - 1:08d}")):
            return before - 1
        runs = [r for r in self.versions(name) if before is None or r < before]
        return runs[-1] if runs else None

    def exists(self, name: str, before: int | None = None) -> bool:
        return self.latest_run(name, before) is not None

    def read(self, name: str, before: int | None = None) -> DataFrame:
        run = self.latest_run(name, before)
        if run is None:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return self.spark.read.parquet(os.path.join(self.path(name), f"r{run:08d}"))

    def read_all(self, name: str) -> DataFrame:
        """Every version of a table, each row with the ``run`` that wrote it."""
        found = self.spark.read.parquet(*[os.path.join(self.path(name), f"r{run:08d}") for run in self.versions(name)])
        return found.withColumn("run", F.regexp_extract("_metadata.file_path", "/r([0-9]{8})/[^/]*$", 1).cast("int"))

    def read_or(self, name: str, empty: DataFrame, before: int | None = None) -> DataFrame:
        return self.read(name, before) if self.exists(name, before) else empty

    def write(self, df: DataFrame, name: str, run: int | None = None) -> DataFrame:
        """Write ``df`` as the state of ``name`` after ``run`` and return it re-read."""
        if run is None:
            last = self.latest_run(name)
            run = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"r{run:08d}"))
        return self.read(name, before=run + 1)

    def write_run_partition(self, df: DataFrame, name: str, run: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"run={run}"))

    def run_partitions(self, name: str, before: int | None = None) -> list[int]:
        """Runs that have completed their partition of ``name``, in order."""
        runs = [int(c.split("=", 1)[1]) for c in self._children(self.path(name))
                if c.startswith("run=") and self._complete(os.path.join(self.path(name), c))]
        return sorted(r for r in runs if before is None or r < before)

    def has_run(self, name: str, run: int) -> bool:
        """Whether a run has completed its partition of ``name``."""
        return self._complete(os.path.join(self.path(name), f"run={run}"))

    def read_run(self, name: str, run: int) -> DataFrame:
        """The partition that one run wrote."""
        return self.spark.read.parquet(os.path.join(self.path(name), f"run={run}"))

    def read_run_partitions(self, name: str, empty: DataFrame, before: int | None = None) -> DataFrame:
        runs = self.run_partitions(name, before)
        if not runs:
            return empty
        return (self.spark.read.option("basePath", self.path(name))
                .parquet(*[os.path.join(self.path(name), f"run={r}") for r in runs]))

    def write_dates(self, df: DataFrame, name: str, run: int, partition_col: str, looked_up: tuple[str, ...] = ()) -> None:
        """Write whole partitions of a large table as ``run`` leaves them.

        Partitions that the run did not touch stay where an earlier run wrote
        them. Nothing written before is changed, so a run that stops half-way
        loses nothing and a retry replaces only its own folder. Files carry
        Bloom filters of the ``looked_up`` columns.
        """
        self.write(self.spark.createDataFrame([], df.schema), f"{name}_columns", run)
        options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in looked_up}
        df.write.mode("overwrite").options(**options).partitionBy(partition_col).parquet(os.path.join(self.path(name), f"run={run}"))

    def read_dates(self, name: str, before: int | None = None, only: list[str] | None = None) -> DataFrame:
        """A table written by :meth:`write_dates`: each partition from the last completed run that wrote it.

        ``only`` names the partitions (``column=value``) to read, by default all.
        """
        newest: dict[str, int] = {}
        if only is None:
            for run in self.run_partitions(name, before):
                newest |= {child: run for child in self.partitions_of(name, run)}
        else:
            for child in only:
                runs = [r for r in self.runs_with(name, child) if before is None or r < before]
                newest |= {child: run for run in runs[-1:]}
        columns = self.read(f"{name}_columns", before)
        if not newest:
            return columns
        found = self.spark.read.option("basePath", self.path(name)).parquet(
            *[os.path.join(self.path(name), f"run={run}", child) for child, run in sorted(newest.items())])
        return found.select(*columns.columns)

    def read_all_dates(self, name: str) -> DataFrame:
        """Every state of the partitions of a table written by :meth:`write_dates`, each row with its ``run``."""
        columns = self.read(f"{name}_columns").withColumn("run", F.lit(None).cast("int"))
        return self.spark.read.schema(columns.schema).option("basePath", self.path(name)).parquet(
            *[os.path.join(self.path(name), f"run={run}") for run in self.run_partitions(name)])

    def runs_with(self, name: str, child: str) -> list[int]:
        """Completed runs that wrote the partition ``child``, in order."""
        fs, pattern = self._fs(os.path.join(self.path(name), "run=*", child))
        runs = [int(st.getPath().getParent().getName().split("=", 1)[1]) for st in fs.globStatus(pattern) or ()]
        return sorted(r for r in runs if self.has_run(name, r))

    def partitions_of(self, name: str, run: int) -> list[str]:
        """Partitions (``column=value``) that one run wrote."""
        return [child for child in self._children(os.path.join(self.path(name), f"run={run}")) if "=" in child]

    def publish(self, run: int, label: str | None = None) -> None:
        """Make the tables of ``run`` the current version; call it after all of them are written."""
        self.write_run_partition(self.spark.createDataFrame([(label,)], "label string"), VERSIONS, run)

    def published(self) -> list[int]:
        """Runs whose tables can be read as versions, oldest first."""
        return self.run_partitions(VERSIONS)

    def version(self, run: int | None = None) -> "Version":
        """All tables as the published ``run`` (by default the last one) left them."""
        runs = self.published()
        if not runs or run is not None and run not in runs:
            raise FileNotFoundError(f"no published version {'' if run is None else run} under {self.root}")
        return Version(self, runs[-1] if run is None else run)


class Version:
    """The tables of one published run. Later runs do not change what it reads."""

    def __init__(self, store: TableStore, run: int):
        self.store, self.run = store, run

    def read(self, name: str) -> DataFrame:
        return self.store.read(name, before=self.run + 1)

    def read_dates(self, name: str) -> DataFrame:
        return self.store.read_dates(name, before=self.run + 1)

    def read_run_partitions(self, name: str, empty: DataFrame) -> DataFrame:
        return self.store.read_run_partitions(name, empty, before=self.run + 1)

    def dates_since(self, name: str, run: int) -> list[str]:
        """Partition values of a table written by :meth:`TableStore.write_dates` that changed after ``run``."""
        later = [r for r in self.store.run_partitions(name, self.run + 1) if r > run]
        return sorted({child.split("=", 1)[1] for r in later for child in self.store.partitions_of(name, r)})
