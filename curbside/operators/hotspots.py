"""Hot spots of dump sites that are more than chance, by the Getis-Ord statistic of grid cells.

Sites are counted, not requests, so one busy address is one site.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.clusters import coordinate_cells
from curbside.session import work_dir
from curbside.sources.export import materialize

# Side of a cell in ten-thousandths of a degree, and the probability of a false verdict anywhere on the map.
CELL, FALSE_ALARM = 50, 0.05


def city_box(zones: DataFrame, layer: str = "council_district") -> DataFrame:
    """The smallest longitude-latitude box around all zones of ``layer``, as one row."""
    points = zones.where(F.col("layer") == layer).select(F.explode(F.flatten("rings")).alias("p"))
    return points.agg(*[f(F.col("p")[c]).alias(f"{name}_{c}") for c in "xy" for name, f in (("least", F.min), ("most", F.max))])


def significant_hot_spots(keyed: DataFrame, zones: DataFrame) -> DataFrame:
    """Every grid cell with a site: its sites, how far its neighbourhood departs from an even spread (``z``), and the verdict.

    ``keyed`` are cleaned requests with their location keys; sites outside the box
    around the council districts are left out.  A neighbourhood is a cell and
    the eight around it, as far as they have sites.  The verdict allows for the
    number of cells, all of which could be hot by chance.  ``z`` is null where the
    statistic is undefined, as in a single cell or when all cells have equally many sites.
    """
    box = F.broadcast(city_box(zones))
    x, y = F.col("cx") / 10_000.0, F.col("cy") / 10_000.0
    inside = y.between(F.col("least_y"), F.col("most_y")) & x.between(F.col("least_x"), F.col("most_x"))
    sites = coordinate_cells(keyed).join(box, inside)
    cells = sites.groupBy(F.floor(F.col("cy") / CELL).alias("cell_y"), F.floor(F.col("cx") / CELL).alias("cell_x")).agg(F.count("*").alias("sites"))
    cells = materialize(cells, work_dir(keyed.sparkSession, "hot_spots"))
    n, mean, deviation = cells.agg(F.count("*"), F.avg("sites"), F.stddev_pop("sites")).first()

    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    seen = cells.select("cell_y", "cell_x", "sites", F.inline(steps))
    seen = seen.select((F.col("cell_y") + F.col("dy")).alias("cell_y"), (F.col("cell_x") + F.col("dx")).alias("cell_x"), "sites")
    around = seen.groupBy("cell_y", "cell_x").agg(F.count("*").alias("w"), F.sum("sites").alias("k"))
    w = F.col("w")
    spread = F.lit(deviation) * F.sqrt(F.try_divide(n * w - w * w, F.lit(n - 1)))
    z = F.try_divide(F.col("k") - F.lit(mean) * w, spread)
    # The two-sided probability times n is below FALSE_ALARM beyond this z.
    limit = -NormalDist().inv_cdf(FALSE_ALARM / 2 / n) if n else None
    verdict = F.when(F.col("z") > limit, "hot").when(F.col("z") < -limit, "cold").otherwise("none") if n else F.lit("none")
    return cells.join(around, ["cell_y", "cell_x"]).select("cell_y", "cell_x", "sites", z.alias("z")).withColumn("verdict", verdict)
