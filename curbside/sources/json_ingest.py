"""Load line-delimited JSON exports with declared schemas into Parquet.

Each table is read with its declared schema (no inference pass over the data)
in permissive mode: a line that is not a JSON object of that schema lands in
the corrupt-record column instead of failing the job.  Good rows are written
to the table's own folder; rejected lines are written, with the file they came
from, to a quarantine folder.  Counts come from the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.sources.tables import SCHEMAS

CORRUPT = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of ``schema`` plus ``_corrupt_record`` (the raw line when it did not parse)."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    return (spark.read.schema(with_corrupt)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .json(path))


def ingest_table(spark: SparkSession, name: str, path: str, target: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Write the good rows of one JSON source to ``target/<name>`` and its bad
    lines to ``target/_rejected/<name>``; returns one summary row."""
    schema = schema or SCHEMAS[name]
    parsed = read_json_lines(spark, path, schema).withColumn("source_file", F.input_file_name())
    good = parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    # Spark refuses a query of raw JSON that reads only the corrupt-record
    # column, so the quarantine keeps the (null) parsed fields beside the line.
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("line"), "source_file", *[f.name for f in schema.fields])
    table_path, rejected_path = f"{target}/{name}", f"{target}/_rejected/{name}"
    good.write.parquet(table_path)
    bad.write.parquet(rejected_path)
    tagged = (spark.read.parquet(table_path).select(F.lit(1).alias("good"), F.lit(0).alias("bad"))
              .unionByName(spark.read.parquet(rejected_path).select(F.lit(0).alias("good"),
                                                                   F.lit(1).alias("bad"))))
    return tagged.agg(F.lit(name).alias("table_name"),
                      F.coalesce(F.sum("good"), F.lit(0)).cast(T.LongType()).alias("rows_written"),
                      F.coalesce(F.sum("bad"), F.lit(0)).cast(T.LongType()).alias("rows_rejected"))


def ingest_json(spark: SparkSession, sources: dict[str, str], target: str) -> DataFrame:
    """Ingest every (table name -> JSON path) into ``target``; one summary row per table."""
    summaries = [ingest_table(spark, name, path, target) for name, path in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), summaries)
