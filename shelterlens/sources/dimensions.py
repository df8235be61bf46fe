"""Loading dimension tables from landed CSV and newline-delimited JSON with inferred types.

Inferred integers are widened to bigint and fractional numbers to double, so
a reload does not change a column's type with the values it happens to hold.
Text keeps its spaces. A JSON file must hold one object per line: a top-level
array or a malformed line fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "mode": "FAILFAST",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",  # only an unquoted empty cell is null; a quoted "" stays ''
}


class MalformedDimensionFile(ValueError):
    """A landed dimension file that must not replace the current table."""


def widen_numbers(df: DataFrame) -> DataFrame:
    """Integers of any width to bigint; float and decimal to double; other types unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType)):
            cols.append(F.col(f"`{f.name}`").cast("bigint").alias(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DecimalType)):
            cols.append(F.col(f"`{f.name}`").cast("double").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file: columns that hold only numbers become numbers, all others stay text."""
    inferred = spark.read.options(**CSV_READ_OPTIONS).csv(path).schema
    schema = T.StructType([f if isinstance(f.dataType, T.NumericType) else T.StructField(f.name, T.StringType())
                           for f in inferred])
    options = {**CSV_READ_OPTIONS, "inferSchema": "false"}
    return widen_numbers(spark.read.schema(schema).options(**options).csv(path))


def check_ndjson(spark: SparkSession, path: str) -> None:
    """Fail when a non-blank line of the file is not a single JSON object."""
    lines = spark.read.text(path).select(F.trim("value").alias("v")).where(F.col("v") != "")
    not_object = ~F.col("v").startswith("{") | F.from_json("v", "map<string,string>").isNull()
    bad = lines.where(not_object).limit(1).collect()
    if bad:
        raise MalformedDimensionFile(f"{path}: not one JSON object per line: {bad[0].v[:80]!r}")


def load_ndjson_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A newline-delimited JSON file with inferred column types; malformed input fails."""
    check_ndjson(spark, path)
    return widen_numbers(spark.read.option("mode", "FAILFAST").json(path))


def replace_dimension(df: DataFrame, table_path: str) -> None:
    """Parse the whole input first, then overwrite the table; a parse error leaves it as it was."""
    df.write.format("noop").mode("overwrite").save()
    df.write.mode("overwrite").parquet(table_path)
