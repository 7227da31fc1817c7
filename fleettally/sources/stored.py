"""Parquet tables that support appends, partition overwrites and upserts.

Spark reads and writes the data. The table's commit log only tracks each partition's current
directories, along with the job's progress. Data and progress are therefore committed atomically,
which lets a job resume without losing or repeating work.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettally.functions.periods import utc_date
from fleettally.session import create_empty_df
from fleettally.sources.commits import CommitLog

# Compact a partition once it spans this many commits.
COMPACT_AFTER = 24

# Telemetry compresses so well that a default-sized row group would be too large for one task.
_ROW_GROUP_ROWS = 250_000


def partition_by_day(ts: Column | str) -> dict[str, Column]:
    """Return a layout that partitions by the UTC date of ``ts``."""
    return {"day": utc_date(ts)}


class StoredTable:
    """A Parquet table at ``path``. ``layout`` maps partition columns to their expressions.

    A partition is identified by its relative path, such as ``day=2024-01-31``. A table without a
    layout has a single partition. Files are sorted by ``order`` so that filters on those columns
    can skip most pages. Writes shuffle rows by the partition columns, unless ``arranged``
    indicates that the input is already partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        layout: Mapping[str, Column] | None = None,
        order: Sequence[Column | str] = (),
    ):
        self.keys: list[str] = []
        self._order = list(order)
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout = dict(layout or {})

    def progress(self) -> dict[str, Any]:
        """Return the most recently committed job progress."""
        return self._log.state().get("progress", {})

    def partitions(self) -> list[str]:
        """List the partitions that contain data."""
        return sorted(self._log.state().get("folders", {}))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions that the rows of ``df`` belong to. Assumes a date-based layout."""
        segments = [
            F.concat(F.lit(f"{name}="), date) for name, date in self._layout.items()
        ]
        return [
            row[0]
            for row in df.select(F.concat_ws("/", *segments)).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes."""
        folders = self._log.state().get("folders", {})
        if partitions is not None:
            folders = {name: folders[name] for name in partitions if name in folders}
        return self._current_rows(folders)

    def last_write(self) -> tuple[DataFrame, list[str]]:
        """Return the rows and partitions written by the latest commit."""
        written = self._log.state().get("written", {})
        return self._current_rows(written), list(written)

    def append(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Append ``df``, first compacting any fragmented partitions."""
        folders = self._log.state().get("folders", {})
        fragmented = [
            name for name, dirs in folders.items() if len(dirs) >= COMPACT_AFTER
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)
        self._commit(df, progress, replaced=None, arranged=arranged)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        progress: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""
        self._commit(df, progress, replaced=partitions, arranged=arranged)

    def obsolete_folders(self) -> list[str]:
        """List commit directories that the current snapshot doesn't use and can be deleted."""
        folders = self._log.state().get("folders", {})
        referenced = {
            path.partition("/")[0] for dirs in folders.values() for path in dirs
        }
        commit_dirs = (f"commit_no={version}" for version in range(self._log.count()))
        return [
            self._log.root.child(name) for name in commit_dirs if name not in referenced
        ]

    def _commit(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None,
        replaced: Collection[str] | None,
        arranged: bool,
    ) -> None:
        missing_cols = [name for name in self._schema.names if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"the rows for {self._log.root.path} lack {', '.join(missing_cols)}"
            )
        version, folder = self._log.begin()
        state = self._log.state()
        output_df = self._stored_rows(df).withColumns(self._layout)
        if self._layout and not arranged:
            # Rebalancing coalesces small partitions into fewer files and splits large ones.
            output_df = output_df.hint("rebalance", *self._layout)
        if self._order:
            output_df = output_df.sortWithinPartitions(*self._layout, *self._order)
        writer = output_df.write.option(
            "parquet.block.row.count.limit", _ROW_GROUP_ROWS
        )
        writer.partitionBy(*self._layout).parquet(
            self._log.root.child(folder), compression="zstd"
        )

        written = {name: [folder] for name in self._partitions_in(folder)}
        dropped = set() if replaced is None else {*replaced, *written}
        retained = {
            k: dirs for k, dirs in state.get("folders", {}).items() if k not in dropped
        }
        self._log.publish(
            version,
            {
                "schema": self._schema.jsonValue(),
                "keys": self.keys,
                "folders": {
                    k: retained.get(k, []) + written.get(k, [])
                    for k in {*retained, *written}
                },
                "written": written,
                "progress": {**state.get("progress", {}), **(progress or {})},
            },
        )

    def _partitions_in(self, folder: str) -> list[str]:
        partitions = [""]
        for _ in self._layout:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in self._log.root.names(f"{folder}/{parent}")
            ]
        return partitions

    def _scan(
        self, folders: Mapping[str, Sequence[str]], schema: StructType
    ) -> DataFrame:
        root = self._log.root
        paths = [
            root.child(f"{path}/{name}")
            for name, dirs in folders.items()
            for path in dirs
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", root.path)
            .parquet(*paths)
        )

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        return df.to(self._schema)

    def _current_rows(self, folders: Mapping[str, Sequence[str]]) -> DataFrame:
        return self._scan(folders, self._schema).to(self._schema)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, taken from the latest commit for that key.

    An upsert writes only the changed rows, so its cost scales with the change, not the table size.
    Partition columns must be derived from the keys alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        layout: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, path, schema, layout, order=keys)
        self.keys = list(keys)
        self._changes = StructType(list(self._schema)).add("deleted", "boolean")

    def upsert(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Upsert ``df``, which must be unique by key. Rows with ``deleted`` true are tombstones."""
        self.append(df, progress)

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        is_deleted = (
            F.col("deleted").eqNullSafe(True)
            if "deleted" in df.columns
            else F.lit(False)
        )
        return df.withColumn("deleted", is_deleted).to(self._changes)

    def _current_rows(self, folders: Mapping[str, Sequence[str]]) -> DataFrame:
        changes_df = self._scan(
            folders, StructType(list(self._changes)).add("commit_no", "long")
        )
        if any(len(dirs) > 1 for dirs in folders.values()):
            value_cols = [name for name in self._changes.names if name not in self.keys]
            changes_df = changes_df.groupBy(*self.keys).agg(
                *[F.max_by(name, "commit_no").alias(name) for name in value_cols]
            )
        return changes_df.filter(~F.col("deleted")).to(self._schema)


def save_table(
    df: DataFrame, path: str, layout: Mapping[str, Column] | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path, df.schema.toNullable(), layout)
    table.replace(df, table.partitions())
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``StoredTable`` or ``KeyedTable`` at ``path``."""
    state = CommitLog(spark, path).state()
    if not state:
        raise FileNotFoundError(f"no table has been written at {path}")
    schema = StructType.fromJson(state["schema"])
    if state["keys"]:
        return KeyedTable(spark, path, schema, state["keys"]).read()
    return StoredTable(spark, path, schema).read()
