"""Writers: headed CSV exports and Parquet working tables.

Each table is one directory of part files written by the executors in
parallel; row counts come from ``observe`` on the write itself, so no second
pass over the data is needed.  Writers never delete: a job that is run again
into the same output folder adds a run of its own, which replaces the earlier
one for readers of ``latest_run`` once all of it is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Tables written at the same time.  Each write is its own Spark job; small
# tables leave most cores idle, so a few run side by side.
CONCURRENT_WRITES = 4


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[str]:
    """A new folder under ``output`` to write to; it is the latest run once the block ends without an error."""
    output = output.rstrip("/")
    name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    yield f"{output}/{name}"
    spark.createDataFrame([(name,)], "run string").coalesce(1).write.mode("append").parquet(f"{output}/runs")


def latest_run(spark: SparkSession, output: str) -> str:
    """The folder of the latest complete run under ``output``."""
    output = output.rstrip("/")
    return f"{output}/{spark.read.parquet(f'{output}/runs').agg(F.max('run')).first()[0]}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> int:
    """Write ``df`` to ``path`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)
    return int(obs.get["rows"])


def write_tables(
    tables: dict[str, DataFrame], directory: str, fmt: str, mode: str = "errorifexists", workers: int = CONCURRENT_WRITES
) -> dict[str, int]:
    """Write each table under ``directory/<name>``; returns rows written per table."""
    base = directory.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(write_counted, df, f"{base}/{name}", fmt, mode) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def write_csv_tables(tables: dict[str, DataFrame], directory: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write each table as headed CSV under ``directory/<name>``; nulls are empty fields."""
    return write_tables(tables, directory, "csv", mode)


def read_csv_tables(spark: SparkSession, tables: dict[str, DataFrame], directory: str) -> dict[str, DataFrame]:
    """Read back what ``write_csv_tables`` wrote, with the types that ``tables`` had."""
    options = {"header": True, "escape": '"', "multiLine": True}
    return {name: spark.read.schema(df.schema).csv(f"{directory}/{name}", **options) for name, df in tables.items()}


def write_parquet_tables(tables: dict[str, DataFrame], directory: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write each table as Parquet under ``directory/<name>``."""
    return write_tables(tables, directory, "parquet", mode)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Cuts the lineage at a table on shared storage: later stages read the
    written files, and a lost executor never replays the upstream work.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
