"""Readers.

Feeds arrive as Parquet (one file or a directory per table), CSV with one
header row, or newline-delimited JSON. Each reader applies the declared schema;
CSV and JSON use FAILFAST so a value that does not fit the schema stops the
load instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.relational import flatten_struct
from adledger.schemas import ALL_TABLES

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark would read it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name/``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single if path_exists(spark, single) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet table ``name`` under ``root`` with its declared schema."""
    schema = schema or ALL_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def missing_fields(declared: T.StructType, found: T.StructType, inside: str = "") -> list[str]:
    """Paths of the declared fields that ``found`` lacks, nested ones included."""
    kinds, missing = {f.name: f.dataType for f in found}, []
    for field in declared:
        if field.name not in kinds:
            missing.append(inside + field.name)
        elif isinstance(field.dataType, T.StructType) and isinstance(kinds[field.name], T.StructType):
            missing += missing_fields(field.dataType, kinds[field.name], f"{inside}{field.name}.")
    return missing


def _require(name: str, declared: T.StructType, found: T.StructType) -> None:
    missing = missing_fields(declared, found)
    if missing:
        raise ValueError(f"{name} lacks the declared columns {missing}")


def load_parquet(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """``read_table`` for a load: a declared column or nested field that the files lack is an error, as it would read as NULL."""
    _require(name, schema, spark.read.parquet(table_path(spark, root, name)).schema)
    return read_table(spark, root, name, schema)


_FIELD = r'(?:[^",\r]*+|"[^"\r]*+(?:""[^"\r]*+)*+")'
_WHOLE_RECORD = rf"^(?!\uFEFF){_FIELD}(?:,{_FIELD})*+$"


def _files_with_broken_records(spark: SparkSession, path: str) -> list[str]:
    """The CSV files under ``path`` in which some line isn't a record by itself."""
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    quoted = F.col("value").contains('"') | F.col("value").contains("\r") | F.col("value").startswith("\uFEFF")
    return [r["file"] for r in lines.where(quoted & ~F.col("value").rlike(_WHOLE_RECORD)).select("file").distinct().collect()]


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with one header row naming the columns of ``schema`` in order, strict parsing.

    An empty field is NULL, a quoted empty one is empty text. Quoted fields may
    hold commas, doubled quotes and line breaks. Many tasks share a large file whose
    lines are all whole records. One with a line break inside a field, or with any
    carriage return, can only be read from its beginning, by one task.
    """

    def read(paths: str | list[str], whole: bool) -> DataFrame:
        return spark.read.schema(schema).csv(
            paths, header=True, enforceSchema=False, mode="FAILFAST", multiLine=whole, escape='"', nullValue="\0", timestampFormat=TIMESTAMPS
        )

    broken = _files_with_broken_records(spark, path)
    if not broken:
        return read(path, whole=False)
    found = {r["file"] for r in spark.read.text(path, wholetext=False).select(F.col("_metadata.file_path").alias("file")).distinct().collect()}
    others = sorted(found - set(broken))
    return read(broken, whole=True).unionByName(read(others, whole=False)) if others else read(path, whole=True)


def _numbers_as_text(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _numbers_as_text(f.dataType)) for f in kind])
    return T.StringType() if isinstance(kind, T.LongType) else kind


def load_ndjson(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Newline-delimited JSON, strict parsing; whole numbers may stand in quotes.

    A declared column or nested field that no object names is an error; one that is
    null everywhere is fine as long as it is written out. Without a ``schema`` the
    one found in the file is used.
    """
    found = spark.read.json(path, mode="FAILFAST")
    if schema is None:
        return found
    if found.columns:
        _require(path, schema, found.schema)
    read = spark.read.schema(_numbers_as_text(schema)).json(path, mode="FAILFAST", timestampFormat=TIMESTAMPS)
    return read.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


def flatten_search_feed(nested: DataFrame) -> DataFrame:
    """Lift the search feed's ``campaign`` and ``metrics`` fields to columns.

    A NULL struct gives NULL fields; ``id`` and ``name`` become ``campaign_id``
    and ``campaign_name``, other leaves keep their names.
    """
    return flatten_struct(
        nested,
        {
            "date": "date",
            "timestamp_utc": "timestamp_utc",
            "campaign_id": "campaign.id",
            "campaign_name": "campaign.name",
            "advertising_channel_type": "campaign.advertising_channel_type",
            "impressions": "metrics.impressions",
            "clicks": "metrics.clicks",
            "cost_micros": "metrics.cost_micros",
            "conversions": "metrics.conversions",
            "conversions_value_micros": "metrics.conversions_value_micros",
        },
    )
