"""Table readers and writers.

Tables at rest are Parquet (one folder or file per table) or header CSV, the
interchange format of the scoring and reporting jobs. CSV is read as strings
by default: later operators coerce exactly the columns they need, and a read
without inference costs one pass less.

In CSV, text cells spell a line break as ``\\n`` or ``\\r`` and a backslash as
``\\\\``, and NULL is ``\\N``, so each row is one line, large files can be split,
and every text comes back as it was. An empty unquoted cell also reads as NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from soundtags.schema import col

# Spellings a CSV cell uses for non-finite doubles; Spark writes and reads these.
CSV_OPTIONS = {
    "header": "true",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables: Parquet, or where there is
    none, header CSV (``name.csv``) with inferred types."""
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", infer=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet, overwriting, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _one_line(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _as_written(text: Column) -> Column:
    # Between double backslashes, each one left starts a line break.
    parts = F.transform(
        F.split(text, r"\\\\", -1),
        lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def _texts_as(df: DataFrame, spelling: Callable[[Column], Column]) -> DataFrame:
    return df.select(
        *[spelling(col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else col(f.name) for f in df.schema]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a header CSV file or folder of parts.

    Every column is a string unless ``infer`` is set or a ``schema`` is given;
    a given schema saves the extra pass that inference makes over the data.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return _texts_as(reader.csv(path), _as_written)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV.

    ``single_file`` gathers the rows into one part; use it only on results
    whose size is bounded (reports), never on row-level tables.
    """
    out = _texts_as(df.coalesce(1) if single_file else df, _one_line)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
