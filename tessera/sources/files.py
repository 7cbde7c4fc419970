"""Typed loads straight from delivered CSV and newline-delimited JSON files.

Spark's own readers split the files across tasks; the schema is declared,
never inferred. Two traps are handled:

* JSON integers delivered as quoted strings (``"year": "1977"``) make
  Spark's JSON reader return NULL for an integer column. The files are
  therefore read with every scalar as text, in ``FAILFAST`` mode (a bad
  line fails the load), and the text is cast to the declared types with
  casts that fail on bad values rather than yielding NULL.
* An empty CSV field is NULL (Spark's default), and a header row is
  skipped per file.

These readers fail a whole load on any bad line; for per-file acceptance
and reports over delivered lines see :mod:`tessera.sources.feed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _as_text(schema: StructType) -> StructType:
    """The same shape with every scalar leaf read as a string."""
    def leaf(dt):
        if isinstance(dt, StructType):
            return StructType([StructField(f.name, leaf(f.dataType), True) for f in dt.fields])
        if isinstance(dt, ArrayType):
            return ArrayType(leaf(dt.elementType), True)
        return StringType()
    return leaf(schema)


def read_ndjson(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Rows of newline-delimited JSON files under ``schema``.

    Quoted numbers are accepted for numeric fields; a value that does not
    convert, or a malformed line, fails the load.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    # The parser stops after the first value, so each line must also parse inside an array and an object.
    whole = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit("}"))).isNotNull()
    checked = F.when(whole, F.col("value")).otherwise(F.raise_error(F.concat(F.lit("malformed JSON line: "), "value")))
    raw = lines.select(F.from_json(checked, _as_text(schema), {"mode": "FAILFAST"}).alias("row")).select("row.*")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, header: bool = True) -> DataFrame:
    """Rows of CSV files under ``schema``; an empty field is NULL and a
    malformed row (wrong field count or a bad value) fails the load."""
    return (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))


def write_named_csv(df: DataFrame, path: str, name: Column) -> None:
    """Write one CSV file with a header for each ``name``, straight below the new folder ``path``.

    Every file is written by a task of its own. NULL becomes an empty field.
    Files get their names once all are complete; until then, and if the job
    fails, they lie in a folder below ``path`` that Spark's readers pass over.
    """
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise FileExistsError(f"{path} exists; name a new folder")
    parts = f"{path.rstrip('/')}/_parts"
    df.withColumn("_file", name).repartition("_file").write.partitionBy("_file") \
        .option("header", True).option("maxRecordsPerFile", 0).csv(parts)
    for part in fs.globStatus(hadoop.Path(parts + "/_file=*/part-*")) or []:
        source = part.getPath()
        if not fs.rename(source, hadoop.Path(target, source.getParent().getName().split("=", 1)[1])):
            raise OSError(f"could not name {source}")
