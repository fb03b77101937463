"""Commit records of jobs that apply the feed batch by batch to a state of their own.

A state is a small set of names and paths (as JSON) that says which written tables
make it up.  Every step writes new tables and then a record naming them::

    <state_dir>/commits/<number>-<attempt>/   last applied batch and the state after it

The record with the greatest number counts.  A step that stopped half-way is never
named, so a restart goes on from the last complete one: no batch is applied twice,
none is skipped, and nothing has to be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

State = dict[str, Any]


@dataclass
class Commit:
    number: int
    upto: int | None  # last applied batch, None before the first
    state: State


def folder_names(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names of the folders in ``path`` (none if it does not exist); with ``complete``, only those that Spark finished writing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(p.getName() for p in folders if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def latest_commit(spark: SparkSession, state_dir: str) -> Commit | None:
    """The newest complete commit, or None before the first."""
    names = folder_names(spark, f"{state_dir}/commits", complete=True)
    if not names:
        return None
    record = spark.read.schema("upto long, state string").json(f"{state_dir}/commits/{names[-1]}").first()
    return Commit(int(names[-1].split("-")[0]), record["upto"], json.loads(record["state"]))


def _record(spark: SparkSession, state_dir: str, commit: Commit) -> Commit:
    row = spark.createDataFrame([(commit.upto, json.dumps(commit.state))], "upto long, state string")
    row.coalesce(1).write.mode("errorifexists").json(f"{state_dir}/commits/{commit.number:012d}-{uuid.uuid4().hex}")
    return commit


def pending_ranges(feed: DataFrame, after: int | None, batches_per_commit: int) -> list[tuple[int, int]]:
    """Consecutive ranges of the batch ids that are still to be applied."""
    rows = feed if after is None else feed.where(F.col("batch_id") > after)
    low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return []
    return [(start, min(start + batches_per_commit - 1, high)) for start in range(low, high + 1, batches_per_commit)]


def apply_batches(
    feed: DataFrame,
    state_dir: str,
    start: Callable[[], State],
    step: Callable[[State, DataFrame], State],
    batches_per_commit: int,
    max_commits: int | None = None,
) -> Commit:
    """Apply the pending batches of ``feed`` in order, one commit per range of batches.

    ``start()`` gives the state before any batch, ``step(state, rows)`` the state
    after the feed rows of a range.  ``max_commits`` bounds the work of one run.
    """
    spark = feed.sparkSession
    commit = latest_commit(spark, state_dir) or _record(spark, state_dir, Commit(0, None, start()))
    for low, high in pending_ranges(feed, commit.upto, batches_per_commit)[:max_commits]:
        state = step(commit.state, feed.where(F.col("batch_id").between(low, high)))
        commit = _record(spark, state_dir, Commit(commit.number + 1, high, state))
    return commit
