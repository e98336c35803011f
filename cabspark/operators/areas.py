"""Areas of busy, neighbouring heat-map cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabspark.session import work_root

# A cell as one number that sorts by x, then y.
_HALF = 1 << 31


def cell_id(x: Column, y: Column) -> Column:
    return x * F.lit(2 * _HALF) + y + F.lit(_HALF)


def components(links: DataFrame) -> DataFrame:
    """``id, first``: the smallest id that every linked id reaches. ``links`` has ``a`` and ``b``, each pair in both directions.

    Each round hands every id the smallest one that its neighbours know, then follows that
    one's own; so a chain's length halves with every round. Rounds are checkpointed.
    """
    known = links.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("first")).checkpoint()
    while True:
        near = links.join(known.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("first").alias("near"))
        nearer = known.join(near, "id").select("id", "first", F.least("first", "near").alias("next"))
        jump = known.select(F.col("id").alias("next"), F.col("first").alias("jump"))
        after = nearer.join(jump, "next").select("id", "first", F.least("next", "jump").alias("next")).checkpoint()
        known = after.select("id", F.col("next").alias("first"))
        if after.where("first != next").isEmpty():
            return known


def hot_areas(by_year: DataFrame) -> DataFrame:
    """``year, area_x, area_y, cells, intensity, share`` of every area in every year with a pickup in it.

    ``by_year`` has a heat map's ``year, cell_x, cell_y, intensity``. A cell is busy if all years
    together bring it at least the mean of all cells; busy cells that touch, even at a corner,
    form one area, named by its first cell.
    """
    work_root(by_year.sparkSession)  # checkpoints need the shared folder
    by_year = by_year.checkpoint()
    totals = by_year.groupBy("cell_x", "cell_y").agg(F.sum("intensity").alias("total"))
    mean = totals.agg(F.avg("total").alias("mean"))
    busy = totals.join(F.broadcast(mean), F.col("total") >= F.col("mean"))
    busy = busy.select("cell_x", "cell_y", cell_id(F.col("cell_x"), F.col("cell_y")).alias("a")).checkpoint()

    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    around = busy.select("a", "cell_x", "cell_y", F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy"))
    around = around.select("a", cell_id(F.col("cell_x") + F.col("dx"), F.col("cell_y") + F.col("dy")).alias("b"))
    links = around.join(busy.select(F.col("a").alias("b")), "b").checkpoint()  # a cell also touches itself

    areas = busy.join(components(links).withColumnRenamed("id", "a"), "a")
    sizes = areas.groupBy("first").agg(F.count(F.lit(1)).alias("cells"))
    years = by_year.groupBy("year").agg(F.sum("intensity").alias("all"))
    counted = by_year.join(areas, ["cell_x", "cell_y"]).groupBy("year", "first").agg(F.sum("intensity").alias("intensity"))
    return counted.join(sizes, "first").join(years, "year").select(
        "year",
        F.shiftright("first", 32).alias("area_x"),
        (F.col("first") - F.shiftright("first", 32) * F.lit(2 * _HALF) - F.lit(_HALF)).alias("area_y"),
        "cells",
        "intensity",
        (F.col("intensity") / F.col("all")).alias("share"),
    )
