"""Two-dimensional kernel density surface with shading levels.

The estimate is a Gaussian kernel density whose kernel covariance ``H`` is
``n^(-1/3)`` times the sample covariance (Scott's rule in two dimensions),
evaluated at the centres of a ``grid x grid`` lattice spanning the points'
range plus three kernel standard deviations on each side.

Evaluating every point against every cell is ``n x grid^2`` work. Instead every latitude is
taken relative to the line ``b * longitude`` with ``b = Hxy / Hxx``. In these sheared coordinates
the kernel is a product of one Gaussian for each axis, so its two passes are independent:

1. points are shared out among the corners of a fine sheared lattice (linear binning), whose
   steps are a few percent of the kernel's deviation along each axis;
2. lattice points spread over the grid columns within the kernel's reach;
3. the sums of each column spread over its grid rows.

Every task adds up its points by lattice corner first, so no single point is shuffled. The
lattice is as fine as the kernel is narrow: where stray points such as (0, 0) stretch the kernel
into a needle narrower than a cell, the needle lies along an axis. The binning error stays below a
thousandth of the peak density, and the truncation at ``truncate`` deviations drops less than
``exp(-truncate^2/2)`` of any point's mass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SingularCovarianceError(ValueError):
    """The points lie on a line (or are fewer than two), so no kernel exists."""


def _moments(points: DataFrame) -> dict:
    row = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp("longitude").alias("vx"),
        F.var_samp("latitude").alias("vy"),
        F.covar_samp("longitude", "latitude").alias("cxy"),
        F.min("longitude").alias("min_x"),
        F.max("longitude").alias("max_x"),
        F.min("latitude").alias("min_y"),
        F.max("latitude").alias("max_y"),
    ).first()
    return row.asDict()


def density_surface(
    points: DataFrame,
    grid: int = 200,
    thresh: float = 0.1,
    levels: int = 100,
    bbox: tuple[float, float, float, float] | None = None,
    truncate: float = 4.5,
    bin_fraction: float = 0.04,
) -> DataFrame:
    """``cell_x, cell_y, density, level`` for every cell of the grid.

    ``points`` has ``longitude, latitude``; rows with a NULL coordinate are
    ignored, and ``bbox`` (min lon, min lat, max lon, max lat) optionally keeps
    only points inside a box, since stray (0, 0) points widen the kernel.
    ``level`` counts the shading levels ``thresh + (1 - thresh) k / (levels - 1)``
    that a cell's cumulative mass share reaches; 0 means unshaded.
    """
    spark: SparkSession = points.sparkSession
    pts = points.select("longitude", "latitude").where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if bbox is not None:
        x0, y0, x1, y1 = bbox
        pts = pts.where(F.col("longitude").between(x0, x1) & F.col("latitude").between(y0, y1))
    m = _moments(pts)
    n = m["n"]
    if n is None or n < 2 or m["vx"] is None:
        raise SingularCovarianceError("fewer than two points")
    vx, vy, cxy = float(m["vx"]), float(m["vy"]), float(m["cxy"])
    det_s = vx * vy - cxy * cxy
    if not (vx > 0 and vy > 0) or det_s <= 1e-12 * vx * vy:
        raise SingularCovarianceError("sample covariance is singular")

    factor = n ** (-1.0 / 3.0)
    hxx, hyy, hxy = factor * vx, factor * vy, factor * cxy
    slope = hxy / hxx
    cond = hyy - hxy * hxy / hxx
    sx, sy, sc = math.sqrt(hxx), math.sqrt(hyy), math.sqrt(cond)

    gx0, gx1 = m["min_x"] - 3 * sx, m["max_x"] + 3 * sx
    gy0, gy1 = m["min_y"] - 3 * sy, m["max_y"] + 3 * sy
    dx, dy = (gx1 - gx0) / (grid - 1), (gy1 - gy0) / (grid - 1)
    step_x, step_y = bin_fraction * sx, bin_fraction * sc

    along = (F.col("longitude") - F.lit(gx0)) / F.lit(step_x)
    off = (F.col("latitude") - F.lit(gy0) - F.lit(slope) * (F.col("longitude") - F.lit(gx0))) / F.lit(step_y)
    split = pts.select(along.alias("u"), off.alias("v")).select(
        F.floor("u").alias("i"), (F.col("u") - F.floor("u")).alias("fi"), F.floor("v").alias("k"), (F.col("v") - F.floor("v")).alias("fk")
    )
    # Each lattice square sums up what its points give to every corner, so a point is one row throughout.
    nearness = lambda part, far: F.col(part) if far else 1 - F.col(part)
    corners = [(a, b) for a in (0, 1) for b in (0, 1)]
    given = [F.sum(nearness("fi", a) * nearness("fk", b)).alias(f"w{a}{b}") for a, b in corners]
    ends = [F.struct((F.col("i") + a).alias("i"), (F.col("k") + b).alias("k"), F.col(f"w{a}{b}").alias("w")) for a, b in corners]
    lattice = split.groupBy("i", "k").agg(*given).select(F.inline(F.array(*ends))).where("w > 0")

    x = F.col("i") * F.lit(step_x)  # from the first grid column
    lo_x = F.greatest(F.lit(0), F.ceil((x - F.lit(truncate * sx)) / F.lit(dx)).cast("int"))
    hi_x = F.least(F.lit(grid - 1), F.floor((x + F.lit(truncate * sx)) / F.lit(dx)).cast("int"))
    cols = lattice.where(lo_x <= hi_x).select("w", "k", x.alias("x"), F.explode(F.sequence(lo_x, hi_x)).alias("cell_x"))
    ex = F.col("cell_x") * F.lit(dx) - F.col("x")
    weight = F.col("w") * F.exp(F.lit(-0.5 / hxx) * ex * ex) / F.lit(math.sqrt(2 * math.pi * hxx))
    columns = cols.groupBy("cell_x", "k").agg(F.sum(weight).alias("a"))

    my = F.lit(gy0) + F.col("k") * F.lit(step_y) + F.lit(slope * dx) * F.col("cell_x")
    lo_y = F.greatest(F.lit(0), F.ceil((my - F.lit(truncate * sc) - F.lit(gy0)) / F.lit(dy)).cast("int"))
    hi_y = F.least(F.lit(grid - 1), F.floor((my + F.lit(truncate * sc) - F.lit(gy0)) / F.lit(dy)).cast("int"))
    rows = columns.where(lo_y <= hi_y).select("cell_x", "a", my.alias("my"), F.explode(F.sequence(lo_y, hi_y)).alias("cell_y"))
    ey = F.lit(gy0) + F.col("cell_y") * F.lit(dy) - F.col("my")
    dens = (
        rows.groupBy("cell_x", "cell_y")
        .agg(F.sum(F.col("a") * F.exp(F.lit(-0.5 / cond) * ey * ey)).alias("s"))
        .select(
            F.col("cell_x").cast("bigint").alias("cell_x"),
            F.col("cell_y").cast("bigint").alias("cell_y"),
            (F.col("s") / F.lit(math.sqrt(2 * math.pi * cond) * n)).alias("density"),
        )
    )

    cells = spark.range(grid * grid).select(
        (F.col("id") % grid).cast("bigint").alias("cell_x"), (F.col("id") / grid).cast("bigint").alias("cell_y")
    )
    full = cells.join(dens, ["cell_x", "cell_y"], "left").select(
        "cell_x", "cell_y", F.coalesce("density", F.lit(0.0)).alias("density")
    )
    # The grid is a fixed grid^2 cells, so one ordered window over it is bounded.
    at_or_below = Window.orderBy("density").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("density").over(at_or_below) / F.sum("density").over(Window.partitionBy())
    level_step = (1.0 - thresh) / (levels - 1)
    level = F.when(F.col("m") < F.lit(thresh), F.lit(0)).otherwise(
        F.least(F.lit(levels), F.floor((F.col("m") - F.lit(thresh)) / F.lit(level_step) + F.lit(1e-9)).cast("int") + 1)
    )
    return full.withColumn("m", share).select("cell_x", "cell_y", "density", level.cast("bigint").alias("level"))
