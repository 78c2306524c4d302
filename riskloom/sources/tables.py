"""Readers and writers at the edges of every job.

Raw extracts are Parquet (or CSV with a header) and are always read with the declared schemas
of :mod:`riskloom.sources.schemas`. Outputs go to a :class:`TableStore` rooted in a shared folder,
by default the session's checkpoint folder, so that written tables survive executor loss and
cut long lineages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(data_dir, name))


class MissingColumns(ValueError):
    """A CSV extract lacks columns that its schema names."""


# Fields with commas, quotes or line breaks stand in double quotes, with inner quotes doubled. An empty field is
# null, and a pair of quotes is the empty text.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Rows of a CSV file that is written here.
CSV_ROWS_PER_FILE = 250_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV files, each with a header line, into the columns of ``schema``.

    Columns are found by their name in the header, so extracts may order them differently or hold more. All
    files of a folder need the same header. A missing folder or column, or a value that does not fit its type,
    fails the job. Texts may hold line breaks, so a file is read by one task: large extracts need many files.
    """
    header = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path).columns
    missing = [name for name in schema.fieldNames() if name not in header]
    if missing:
        raise MissingColumns(f"{path} lacks {', '.join(missing)}")
    stored = T.StructType([schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType()) for name in header])
    # Spark reads a quoted empty field as the text given here; a fresh random one never occurs in the data.
    quoted_empty = uuid.uuid4().hex
    rows = spark.read.schema(stored).options(
        **CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST", emptyValue=quoted_empty
    ).csv(path)

    def restored(field: T.StructField):
        column = F.col(field.name)
        if field.dataType != T.StringType():
            return column
        return F.when(column == quoted_empty, "").otherwise(column).alias(field.name)

    return rows.select(*[restored(field) for field in schema.fields])


def write_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Overwrite a folder of CSV files that :func:`read_csv` reads back unchanged, null and empty texts included.

    No file has more than ``rows_per_file`` rows, as each is read by one task.
    """
    df.write.mode("overwrite").options(
        **CSV_FORMAT, maxRecordsPerFile=rows_per_file, emptyValue='""', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of a risk run, each read with its declared schema. Enrichment works without rules."""

    kyc_clients: DataFrame
    kyc_documents: DataFrame
    account_txns: DataFrame
    country_risk: DataFrame
    compliance_rules: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(**{name: read_raw(spark, data_dir, name) for name in schemas.RAW})

    @classmethod
    def load_csv(cls, spark: SparkSession, folder: str, names: Iterable[str] = tuple(schemas.RAW)) -> "RawTables":
        """Read the named extracts from folders of CSV files, ``<folder>/<name>.csv``."""
        return cls(**{name: read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schemas.RAW[name]) for name in names})


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables: the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory); the
    library never invents a machine-local fallback.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return folder.rstrip("/")


class TableStore:
    """Named Parquet tables under one root folder.

    ``write`` overwrites a table and returns a DataFrame that reads it back, which cuts the
    lineage of whatever produced it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A store in a new, uniquely named sub-folder of the shared folder."""
        return cls(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True
