"""Intake of CSV exports that may hold broken records: what can be read is loaded, the rest is set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize, write_counted

RECORD = "_record"


def count_fields(record: Column) -> Column:
    """Fields of a CSV record; delimiters and line breaks within quotes part nothing."""
    bare = F.regexp_replace(record, r'"[^"]*+(?:""[^"]*+)*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_records(spark: SparkSession, path: str, columns: list[str], row_id: str) -> DataFrame:
    """Every record of a headed CSV export: ``columns`` as text, and for the broken ones the ``reason`` and ``record``.

    A record is broken if it has more or fewer fields than ``columns``, or no whole
    number as ``row_id``.  Fields that a broken record has are given as far as they can be read.  Fields
    may hold line breaks, so Spark reads a file in one task; large exports should come as several files.
    """
    schema = ", ".join(f"`{c}` string" for c in (*columns, RECORD))
    options = {"header": True, "escape": '"', "multiLine": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD}
    rows = spark.read.schema(schema).csv(path, **options)
    text = F.regexp_replace(RECORD, r"\r?\n\z", "")
    fields = F.when(F.col(RECORD).isNotNull(), count_fields(text))
    number = F.col(row_id).rlike(r"^[+-]?[0-9]+\z") & F.col(row_id).try_cast("long").isNotNull()
    reason = F.when(fields < len(columns), "too_few_fields").when(fields > len(columns), "too_many_fields").when(~F.coalesce(number, F.lit(False)), "bad_row_id")
    # A bad row id is no fault to Spark, so its record is written out again from its fields.
    again = F.to_csv(F.struct(*columns), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    found = rows.select(*columns, text.alias("_text"), reason.alias("reason"))
    return found.select(*columns, "reason", F.when(F.col("reason").isNotNull(), F.coalesce("_text", again)).alias("record"))


def take_in(spark: SparkSession, path: str, columns: list[str], row_id: str, output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load a CSV export into ``output``: the table ``accepted`` with all fields, and ``rejected`` with text and reason.

    Both are returned as written.  The job fails if they do not add up to the records read.
    """
    folder = output or work_dir(spark, "intake")
    records = materialize(read_records(spark, path, columns, row_id), f"{folder}/records")
    good = records.where("reason is null").select(*columns).withColumn(row_id, F.col(row_id).cast("long"))
    taken = write_counted(good, f"{folder}/accepted") + write_counted(records.where("reason is not null"), f"{folder}/rejected")
    if taken != records.count():
        raise ValueError(f"{taken} records were accepted or rejected, but {records.count()} were read")
    return spark.read.parquet(f"{folder}/accepted"), spark.read.parquet(f"{folder}/rejected")
