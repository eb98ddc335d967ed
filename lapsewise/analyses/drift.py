"""Feature drift detection between a model's training population and later subscribers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.analyses.snapshots import SNAPSHOT_FEATURES
from lapsewise.operators.ordering import with_cumulative_counts, log_bucket
from lapsewise.sources.scratch import truncate_lineage

# The 95% quantile of the Kolmogorov distribution.
_KS_CRITICAL_VALUE = 1.358


def feature_drift(
    snapshots: DataFrame,
    earlier: date,
    later: date,
    features: Sequence[str] = SNAPSHOT_FEATURES,
) -> DataFrame:
    """Compute each feature's mean at both cutoffs and the exact Kolmogorov-Smirnov ``distance``.

    The distance is the maximum difference between the empirical CDFs. With large samples, even a
    small distance is ``significant``. The result is empty if either cutoff has no customers.
    """
    is_earlier, is_later = (F.col("cutoff") == cutoff for cutoff in (earlier, later))
    counts = [
        F.count_if(is_earlier).alias("earlier"),
        F.count_if(is_later).alias("later"),
    ]
    values = snapshots.select(
        "cutoff", *(F.col(name).cast("double") for name in features)
    )
    unpivoted = values.unpivot("cutoff", list(features), "feature", "value")
    frequencies = truncate_lineage(
        unpivoted.groupBy("feature", "value").agg(*counts), "frequencies"
    )
    sizes = frequencies.filter(F.col("feature") == features[0]).agg(
        F.sum("earlier"), F.sum("later")
    )
    earlier_size, later_size = sizes.first()
    if not (earlier_size and later_size):
        frequencies = frequencies.limit(0)
        earlier_size = 1
        later_size = 1

    proportions = frequencies.withColumns(
        {
            "earlier": F.col("earlier") / earlier_size,
            "later": F.col("later") / later_size,
        }
    )
    # The cumulative sum of these differences equals the difference between the empirical CDFs.
    diffs = proportions.withColumn("count", F.col("earlier") - F.col("later"))
    cdf_diffs = with_cumulative_counts(
        diffs, "value", log_bucket("value"), within=["feature"]
    )
    drift_stats = cdf_diffs.groupBy("feature").agg(
        F.expr("sum(value * earlier)").alias("earlier_mean"),
        F.expr("sum(value * later)").alias("later_mean"),
        F.expr("max(abs(below + count))").alias("distance"),
    )
    threshold = _KS_CRITICAL_VALUE * math.sqrt(1 / earlier_size + 1 / later_size)
    return drift_stats.withColumn("significant", F.col("distance") > threshold)
