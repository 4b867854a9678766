"""Reading the raw lending tables and the folders jobs write to.

Tables are read with their declared schema, and floating NaN becomes NULL on
read, so every later aggregate can treat "missing" as SQL NULL only.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.functions.columns import nan_to_null
from lendscope.sources.schemas import TABLE_NAMES, table_schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema and NaN turned into NULL."""
    raw = spark.read.schema(table_schema(name)).parquet(table_path(source_dir, name))
    return nan_to_null(raw)


def read_tables(spark: SparkSession, source_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Several raw tables by name."""
    return {name: read_table(spark, source_dir, name) for name in names}


def input_state(spark: SparkSession, source_dir: str, names=TABLE_NAMES) -> tuple:
    """Names, sizes and times of all files of the tables, from one listing per folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        found = path.getFileSystem(conf).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(files))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files) rather
    than a single file, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


# Entry points for one machine may set this to a function that names a folder. It is
# asked when a session whose tasks all run in one process has no shared folder.
single_machine_dir: Callable[[], str] | None = None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate and output tables go there so that every executor can read
    them and a lost executor never takes data with it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if single_machine_dir is None or not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(single_machine_dir())
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def output_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/lendscope/{job}/{uuid.uuid4().hex}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Store a table and return it read back, which also cuts its lineage.

    What Spark shuffled for it is removed as soon as it is stored, so a job of many steps needs
    the disk of its largest step, not of all together."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def store_table(spark: SparkSession, df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write a job's result under the shared folder (or ``path``) and read it back."""
    return write_parquet(df, path or output_path(spark, job))


def write_csv(df: DataFrame, path: str) -> None:
    """Delimited text with a header row.  NULL is written as an empty field
    and an empty string as a quoted one, so the two stay distinct."""
    df.write.mode("overwrite").option("header", True).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read delimited text written by ``write_csv`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .csv(path)
    )


# Text that delimited exports use for a missing value.  'XNA' and 'XAP' are
# real categories and are kept.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, line_end: str | None = None) -> DataFrame:
    """Read delimited text with a header row: quotes inside quoted text are doubled, and quoted
    text may hold line breaks, so a file is read by one task; split large exports into
    several files of one folder.

    With ``schema`` the columns are taken by name, in any order, and get the declared types; text
    that isn't a number in a number column is an error.  Without it types are inferred (one
    extra pass).  The usual missing-value tokens become NULL, and 'inf' is an infinity.  Rows may
    end in any line break; where they end in two characters, name them as ``line_end`` to
    keep such breaks inside text as they are.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if line_end is not None:
        reader = reader.option("lineSep", line_end)
    if schema is None:
        reader = reader.option("inferSchema", True).option("positiveInf", "inf").option("negativeInf", "-inf")
    df = reader.csv(path)
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    out = []
    for f in wanted.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        if dict(df.dtypes)[f.name] == "string":
            c = F.when(~c.isin(*MISSING_TOKENS), c).cast(f.dataType)
        out.append(c.alias(f.name))
    return nan_to_null(df.select(*out))


def import_csv_tables(spark: SparkSession, csv_dir: str, target_dir: str, names=TABLE_NAMES) -> None:
    """Store the raw tables, given as ``<name>.csv`` (a file, or a folder of files), in the layout
    that every job takes as its source folder."""
    for name in names:
        imported = csv_scan(spark, f"{csv_dir.rstrip('/')}/{name}.csv", table_schema(name))
        imported.write.mode("overwrite").parquet(table_path(target_dir, name))


def write_features(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store a feature table for a later stage (Parquet, or CSV with a header)
    and return it read back."""
    if fmt == "csv":
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema)
    return write_parquet(df, path)
