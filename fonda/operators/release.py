"""Search demand in a form that describes nobody in particular."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.functions.text import fold_key
from fonda.session import checkpoint_dir

log = logging.getLogger(__name__)


def demand_map(searches: DataFrame, least_users: int = 10, levels: int = 4, cells_per_degree: int = 100) -> DataFrame:
    """Searches and users by week, theme and map cell, with ``least_users`` at least in each row.

    Groups with fewer users are merged into cells twice as wide, up to ``levels``
    sizes; what is still too small is withheld, and its searches are logged. No
    search counts twice. Searches are first added up by user, so a busy user is
    one row per cell.
    """
    checkpoint_dir(searches.sparkSession)
    cells = [F.floor(F.col(f"coordinates.{c}") * float(cells_per_degree)).cast("int").alias(f"cell_{c[:3]}") for c in ("latitude", "longitude")]
    rows = searches.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select(
        F.date_trunc("week", "timestamp").cast("date").alias("week_start"), fold_key(F.col("search_theme")).alias("theme"), *cells, "user_id"
    ).where("theme <> '' AND cell_lat IS NOT NULL AND cell_lon IS NOT NULL")
    group = ["week_start", "theme", "cell_lat", "cell_lon"]
    rows = rows.groupBy(*group, "user_id").agg(F.count(F.lit(1)).alias("searches")).checkpoint()
    published = []
    for level in range(levels):
        sizes = rows.groupBy(*group).agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("users")).checkpoint()
        enough = F.col("users") >= least_users
        published.append(sizes.where(enough).select("week_start", "theme", F.lit(level).alias("level"), "cell_lat", "cell_lon", "searches", "users"))
        left = rows.join(sizes.where(~enough).select(*group), group, "left_semi")
        halved = [F.floor(F.col(c) / 2).cast("int").alias(c) for c in ("cell_lat", "cell_lon")]
        rows = left.select("week_start", "theme", *halved, "user_id", "searches").groupBy(*group, "user_id").agg(F.sum("searches").alias("searches")).checkpoint()
    log.info("withheld %d searches", rows.agg(F.sum("searches")).first()[0] or 0)
    out = published[0]
    for part in published[1:]:
        out = out.union(part)
    return out
