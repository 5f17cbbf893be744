"""Record versions: a clinical record is landed once per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, columns=None, key: str = "id",
                    version: str = "write_date") -> DataFrame:
    """Keep, per ``key``, the row with the largest ``version``.

    Rows equal in (key, version) are identical copies, so which copy wins does
    not matter.  ``columns`` restricts the output (key and version are always
    read) so that only needed columns reach the shuffle.  The top-1 filter on
    ``row_number`` lets Spark apply a partial per-key limit before the
    exchange, so re-landed copies are dropped map-side.
    """
    if columns is not None:
        keep = [key, version] + [c for c in columns if c not in (key, version)]
        df = df.select(*keep)
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))
