"""Reading the operational tables under their declared schemas.

Each table is one Parquet dataset named after the table inside a source folder.
The reader checks the stored column names and types against the declared schema
and fails the job on a mismatch, instead of letting a renamed or retyped column
silently turn into nulls further down the plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velostar.schemas import SOURCE_SCHEMAS, schema_mismatch


class SchemaMismatchError(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def enforce_schema(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """Return ``df`` unchanged if it matches ``declared``, else raise."""
    problems = schema_mismatch(df.schema, declared)
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df


def read_source(spark: SparkSession, source_dir: str, name: str,
                declared: StructType | None = None) -> DataFrame:
    """Scan one source table; the declared schema is checked before any row is read."""
    declared = declared if declared is not None else SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    return enforce_schema(df, declared, table_path(source_dir, name))


#: Comma-separated text that keeps every value: quotes are doubled, so a backslash is plain
#: text, and white space and line breaks inside a value stay.
_CSV = {"header": "true", "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_any(spark: SparkSession, path: str, fmt: str = "parquet",
             schema: StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Extract a table from Parquet, CSV, JSON, ORC or JDBC.

    CSV and JSON are read with the declared schema (never inferred), so a column
    that does not parse becomes a null that ingestion quarantines; with the option
    ``mode`` set to ``FAILFAST`` it ends the job instead.  In CSV, nothing between two
    commas is null, and a pair of quotes is an empty text.  For JDBC,
    pass ``url``, ``dbtable`` and, for a parallel read, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options``.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Spark also takes a value that equals the null text for null, so it gets one that no file has.
        reader = reader.options(**_CSV, nullValue=uuid.uuid4().hex)
    reader = reader.options(**(options or {}))
    if fmt in ("csv", "json") and schema is not None:
        reader = reader.schema(schema)
    df = reader.load() if fmt == "jdbc" else reader.load(path)
    if schema is not None and fmt not in ("csv", "json"):
        df = enforce_schema(df, schema, path)
    return df


def write_text(df: DataFrame, path: str, fmt: str) -> None:
    """Export a table as ``csv`` or as lines of ``json`` that :func:`read_any` reads back unchanged.

    Files hold a bounded number of rows, as one with line breaks in its values is read by a
    single task.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", 1_000_000).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    (writer.options(**_CSV) if fmt == "csv" else writer).format(fmt).save(path)


class Sources:
    """The operational tables of one source folder, as lazy DataFrames.

    A table is opened on first use, so a job reads the schemas of its own tables only.
    Spark lists a table's files when it opens it; load the sources anew to see later files.
    """

    sales_order_detail: DataFrame
    sales_order_header: DataFrame
    sales_customer: DataFrame
    dim_product: DataFrame
    product_updates: DataFrame
    dim_territory: DataFrame
    dim_date: DataFrame

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._source_dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        table = read_source(self._spark, self._source_dir, name)
        setattr(self, name, table)
        return table


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The source tables of ``source_dir`` as they are now."""
    return Sources(spark, source_dir)
