"""Jobs that keep the reporting star current from the feed, in a state folder of their own.

Each applies only the feed batches after its last commit, so a daily run costs what
the new batch touches, and a run after a stop goes on where the last commit ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import star_refresh
from curbside.operators.commits import State, apply_batches
from curbside.operators.spatial import impute_zip
from curbside.plans import common
from curbside.plans.feed import BATCHES_PER_COMMIT
from curbside.session import work_dir
from curbside.sources.export import write_parquet_tables


def refresh_keys(
    spark: SparkSession, data_dir: str, state_dir: str, batches_per_commit: int = BATCHES_PER_COMMIT, max_commits: int | None = None
) -> DataFrame:
    """Register the dimension members of the export, then those of all pending feed batches; returns the registry."""
    feed, zones = common.feed(spark, data_dir), common.zones(spark, data_dir)

    def start() -> State:
        return star_refresh.extend_keys(spark, state_dir, {}, star_refresh.members(impute_zip(common.cleaned(spark, data_dir), zones)))

    def step(state: State, rows: DataFrame) -> State:
        prepared = star_refresh.prepared_versions(rows, zones)
        return star_refresh.extend_keys(spark, state_dir, state, star_refresh.members(prepared, F.col("batch_id")))

    commit = apply_batches(feed, state_dir, start, step, batches_per_commit, max_commits)
    return star_refresh.key_list(star_refresh.read_keys(spark, commit.state))


def stable_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every dimension member, and the feed batch that brought it."""
    return refresh_keys(spark, data_dir, work_dir(spark, "stable_dimension_keys"))


def refresh_star(
    spark: SparkSession, data_dir: str, state_dir: str, batches_per_commit: int = BATCHES_PER_COMMIT, max_commits: int | None = None
) -> State:
    """Apply all pending feed batches to the reporting star in ``state_dir``; returns its state.

    ``star_refresh.read_fact`` and ``read_keys`` read the star of a state; its
    dimension tables lie in the folder ``state["dimensions"]``.
    """
    feed, zones = common.feed(spark, data_dir), common.zones(spark, data_dir)

    def with_dimensions(state: State) -> State:
        path = f"{state_dir}/dimensions/{len(state['keys'])}-{state['keys'][-1].rsplit('/', 1)[-1]}"
        if state.get("dimensions") == path:
            return state
        write_parquet_tables(star_refresh.dimension_tables(star_refresh.read_keys(spark, state), common.category_map(spark, data_dir)), path)
        return {**state, "dimensions": path}

    def start() -> State:
        return with_dimensions(star_refresh.first_load(spark, state_dir, impute_zip(common.cleaned(spark, data_dir), zones)))

    def step(state: State, rows: DataFrame) -> State:
        return with_dimensions(star_refresh.apply_versions(spark, state_dir, state, star_refresh.prepared_versions(rows, zones)))

    return apply_batches(feed, state_dir, start, step, batches_per_commit, max_commits).state


def reporting_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed reporting fact after all feed batches."""
    state_dir = work_dir(spark, "reporting_star_refresh")
    return star_refresh.read_fact(spark, state_dir, refresh_star(spark, data_dir, state_dir))
