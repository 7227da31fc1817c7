"""Read CSV files with differing headers and maintain a versioned CSV output file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettally.functions.csv_text import csv_cells, split_csv_lines
from fleettally.session import create_empty_df
from fleettally.sources.commits import CommitLog, Folder
from fleettally.sources.tables import HISTORY_FILES

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timeZone": "UTC",
}


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(file_id, file_path, csv_text)`` row per CSV file. Empty if ``path`` is missing."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, HISTORY_FILES.schema)
    options = {
        "wholetext": True,
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": True,
    }
    file_path = F.col("_metadata.file_path")
    return spark.read.text(str(path), **options).select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_path"),
        F.col("value").alias("csv_text"),
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Explode CSV files into one ``(file_id, header, row_no, cells)`` row per non-empty line.

    ``cells`` holds the raw values. The header itself is row 0.
    """
    return (
        files_df.select("file_id", split_csv_lines(F.col("csv_text")).alias("lines"))
        .withColumn("header", csv_cells(F.get("lines", 0)))
        # With a non-outer explode, Spark would split each file again for its emptiness check.
        .select(
            "file_id", "header", F.posexplode_outer("lines").alias("row_no", "line")
        )
        .filter(F.col("line").isNotNull())
        .select("file_id", "header", "row_no", csv_cells(F.col("line")).alias("cells"))
    )


class VersionedCsvFile:
    """A single CSV file with a header, such as a report history, versioned under ``path``.

    Each write creates a new version, so a failed write leaves the previous one readable.
    External tools read ``<path>.csv``, an atomically updated copy of the current version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self.public_file = f"{self._log.root.path}.csv"

    def current_file(self) -> str | None:
        """Return the path of the current version, or ``None`` if nothing has been written."""
        relative_path = self._log.state().get("file")
        return relative_path and self._log.root.child(relative_path)

    def read(self) -> DataFrame:
        """Read the current version with the same schema as ``read_csv_folder``."""
        current_path = self.current_file()
        if current_path is None:
            return create_empty_df(self._spark, HISTORY_FILES.schema)
        return read_csv_folder(self._spark, current_path)

    def write(self, df: DataFrame, sort_col: str) -> None:
        """Write ``df`` as a new version, sorted by ``sort_col``, which is then dropped."""
        version, commit_dir = self._log.begin()
        if not version and Folder(self._spark, self.public_file).exists():
            raise FileExistsError(
                f"{self.public_file} wasn't written here and won't be replaced"
            )
        sorted_df = df.repartition(1).sortWithinPartitions(sort_col).drop(sort_col)
        sorted_df.write.options(**_CSV_OPTIONS).csv(self._log.root.child(commit_dir))
        (file_name,) = self._log.root.names(commit_dir)
        self._log.publish(version, {"file": f"{commit_dir}/{file_name}"})
        self._log.root.mirror(f"{commit_dir}/{file_name}", self.public_file)

    def read_typed(self, schema: StructType) -> DataFrame:
        """Read the public file with Spark's standard CSV reader and the given schema."""
        options = {**_CSV_OPTIONS, "multiLine": True}
        return self._spark.read.schema(schema).options(**options).csv(self.public_file)
