"""Learning styles: groups of learners alike in hint use, accuracy, pace and confidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.plans.interactions import interactions_at
from tutorscope.sources.store import published, reliable_checkpoint

TRAITS = ["hint_share", "accuracy", "response_time_s", "confidence"]
SEGMENTS = 4
#: A learner's own centre is at most twice as far off as the centres last moved.
SETTLED = 0.004


def _distance(centre: tuple[float, ...]) -> Column:
    return F.sqrt(sum(((F.col(f"_{c}") - x) ** 2 for c, x in zip(TRAITS, centre)), F.lit(0.0)))


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    away = F.array(*map(_distance, centres))
    return F.array_position(away, F.array_min(away)).cast("int") - 1


def _first_centres(points: DataFrame) -> list[tuple[float, ...]]:
    """The mean, then centres that each lie farthest from those before, ties going to the smallest learner id."""
    centres = [(0.0,) * len(TRAITS)]
    while len(centres) < SEGMENTS:
        away = F.array_min(F.array(*map(_distance, centres)))
        far = points.agg(F.max(F.struct(away.alias("d"), (-F.col("user_id")).alias("u"), *[f"_{c}" for c in TRAITS])).alias("p")).first()["p"]
        if far is None or far["d"] == 0:
            break
        centres.append(tuple(far[f"_{c}"] for c in TRAITS))
    return centres


def learning_styles(inter: DataFrame) -> tuple[DataFrame, list[tuple[float, ...]]]:
    """Each learner's traits and ``segment``, and the segments' centres on standardised traits (k-means).

    Re-delivered attempts count once and attempts without a learner are left out. For grouping, a missing trait takes
    its mean over learners. Only the table of learners is read in each round.
    """
    learners = reliable_checkpoint(
        inter.dropDuplicates(["interaction_id"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.avg(F.coalesce((F.col("hint_used") == "yes").cast("double"), F.lit(0.0))).alias("hint_share"),
            F.avg("user_accuracy").alias("accuracy"),
            F.avg("response_time_seconds").alias("response_time_s"),
            F.avg("confidence_rating").alias("confidence"),
        )
    )
    means = learners.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in TRAITS]).first()
    filled = {c: F.coalesce(F.col(c), F.lit(means[c])) for c in TRAITS}
    spread = learners.agg(*[F.stddev_pop(filled[c]).alias(c) for c in TRAITS]).first()
    scaled = {f"_{c}": (filled[c] - means[c]) / spread[c] if (spread[c] or 0) > 1e-12 * abs(means[c]) else F.lit(0.0) for c in TRAITS}
    points = learners.withColumns(scaled)
    centres = _first_centres(points)
    moved = 1.0
    while moved > SETTLED:
        found = points.groupBy(_nearest(centres).alias("segment")).agg(*[F.avg(f"_{c}").alias(c) for c in TRAITS]).collect()
        after = dict(enumerate(centres)) | {r["segment"]: tuple(r[c] for c in TRAITS) for r in found}
        moved = max(sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5 for a, b in zip(centres, after.values()))
        centres = list(after.values())
    return points.select("user_id", *TRAITS, _nearest(centres).alias("segment")), centres


def learning_style_segments_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning styles of a data folder; the segments' centres are stored among the shared results."""
    styles, centres = learning_styles(interactions_at(spark, data_dir))
    columns = ", ".join(f"{c} double" for c in TRAITS)
    published(spark.createDataFrame([(k, *c) for k, c in enumerate(centres)], f"segment int, {columns}"), "learning_style_centres")
    return styles
