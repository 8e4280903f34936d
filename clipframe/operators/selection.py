"""Selecting the sample: screen coded epochs and draw a fixed number per subject.

Draws are seeded and depend only on the seed and the clip keys, so a rerun or
a different partitioning gives the same sample. Per-subject top-n uses a
``row_number() <= n`` filter, which Spark runs as a window group limit: each
task keeps only its best n rows per subject before the shuffle, so a subject
holding a large share of all epochs never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.functions.logic import BLOCKING_LABELS, is_one_of
from clipframe.functions.sampling import seeded_rank_key
from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.operators.catalog import (
    attach_trips,
    coded_epochs,
    coded_videos,
    delivered_stems,
    paired_clips,
)
from clipframe.sources.catalog import distinct_paths

QUOTA = 12


def coded_label_sets(coded_10hz: DataFrame, blocking: tuple[str, ...] = BLOCKING_LABELS) -> DataFrame:
    """Per coded label file: sorted distinct labels, distinct line count, and whether any label blocks.

    Distinct lines are counted with ``count_distinct``, which Spark plans as a
    grouping on (in_path, line_no) followed by a count, so no set of line
    numbers is held for a long file. The label set is bounded by the label
    vocabulary. Labels compare exactly; NULL labels never block.
    """
    return coded_10hz.groupBy("in_path").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count_distinct("line_no").alias("n_lines"),
        F.coalesce(F.bool_or(is_one_of("label", blocking)), F.lit(False)).alias("blocked"),
    )


def screen_coded_epochs(paired: DataFrame, coded_10hz: DataFrame, blocking: tuple[str, ...] = BLOCKING_LABELS) -> DataFrame:
    """Paired epochs whose label file has no blocking label (empty files pass)."""
    blocked_files = coded_10hz.where(is_one_of("label", blocking)).select("in_path").distinct()
    return paired.join(blocked_files, "in_path", "left_anti")


def eligible_pool(catalog: DataFrame, trips: DataFrame, coded_10hz: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """The selection funnel: coded epochs, their videos, pairs and the screened pool."""
    coded = coded_epochs(catalog, trips, layout)
    videos = coded_videos(catalog, coded, layout=layout)
    paired = paired_clips(coded, videos)
    pool = screen_coded_epochs(paired, coded_10hz)
    return {"coded": coded, "videos": videos, "paired": paired, "pool": pool}


def draw_per_group(rows: DataFrame, group: str, key: str, n: int, seed: int | str) -> DataFrame:
    """At most ``n`` rows per group, chosen by a seeded hash order of ``key``.

    NULL group values form one group. Adds ``_draw`` (1-based draw position).
    """
    w = Window.partitionBy(group).orderBy(seeded_rank_key(seed, key), F.col(key))
    return rows.withColumn("_draw", F.row_number().over(w)).where(F.col("_draw") <= F.lit(n))


def sample_per_subject(pool: DataFrame, n: int = QUOTA, seed: int | str = 0) -> DataFrame:
    """Exactly ``n`` epochs from every subject with at least ``n`` (NULL subjects are one group)."""
    counts = pool.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(n))
    counts = counts.select(F.col("subject_id").alias("_subject"))
    drawn = draw_per_group(pool, "subject_id", "clip_id", n, seed)
    return drawn.join(counts, drawn["subject_id"].eqNullSafe(counts["_subject"]), "left_semi").drop("_draw")


def select_sample(catalog: DataFrame, trips: DataFrame, coded_10hz: DataFrame, n: int = QUOTA, seed: int | str = 0,
                  layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The drawn sample: subject_id, clip_id, trip_id, start_frame, trip_label_share, in_path."""
    pool = eligible_pool(catalog, trips, coded_10hz, layout)["pool"]
    return sample_per_subject(pool, n, seed).select(
        "subject_id", "clip_id", "trip_id", "start_frame", "trip_label_share", "in_path"
    )


def eligible_subject_counts(catalog: DataFrame, trips: DataFrame, coded_10hz: DataFrame, n: int = QUOTA,
                            layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per subject (NULL subjects one group): coded, paired and eligible epoch counts."""
    stages = eligible_pool(catalog, trips, coded_10hz, layout)
    coded = stages["coded"].select("clip_id", "subject_id")
    paired = stages["paired"].select("clip_id", F.lit(1).alias("_paired"))
    eligible = stages["pool"].select("clip_id", F.lit(1).alias("_eligible"))
    flags = coded.join(paired, "clip_id", "left").join(eligible, "clip_id", "left")
    return flags.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_coded"),
        F.count("_paired").alias("n_paired"),
        F.count("_eligible").alias("n_eligible"),
    ).withColumn("qualifies", F.col("n_eligible") >= F.lit(n))


def deliver_sample(sample: DataFrame, videos: DataFrame, catalog: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Delivery manifest of a drawn sample: (clip_id, asset, in_path, out_path, source_exists).

    Assets: each source video of the clip (to the 2- or 4-panel folder under
    the delivered name), its 10 Hz label file and its 10 Hz signal file.
    """
    video_rows = sample.select("clip_id", "trip_label_share", "start_frame").join(
        videos.select("clip_id", "in_path", "panels"), "clip_id"
    ).select(
        "clip_id",
        F.lit("video").alias("asset"),
        "in_path",
        F.concat(
            F.lit(layout.delivery + "/videos/"),
            F.col("panels").cast("string"),
            F.lit("-panel/"),
            F.col("trip_label_share"),
            F.lit("_"),
            F.col("start_frame").cast("string"),
            F.lit(".mp4"),
        ).alias("out_path"),
    )
    label_rows = sample.select(
        "clip_id",
        F.lit("labels_10hz").alias("asset"),
        "in_path",
        F.concat(F.lit(layout.previous_10hz + "/"), F.regexp_extract("in_path", r"([^/]*)$", 1)).alias("out_path"),
    )
    can_rows = sample.select(
        "clip_id",
        F.lit("can_10hz").alias("asset"),
        F.concat(F.lit(layout.can_epochs_10hz + "/"), F.col("clip_id"), F.lit("_can.csv")).alias("in_path"),
        F.concat(F.lit(layout.delivered_can_10hz + "/"), F.col("clip_id"), F.lit("_can.csv")).alias("out_path"),
    )
    manifest = video_rows.unionByName(label_rows).unionByName(can_rows)
    known = distinct_paths(catalog).select("in_path", F.lit(True).alias("_known"))
    return manifest.join(known, "in_path", "left").select(
        "clip_id", "asset", "in_path", "out_path", F.coalesce(F.col("_known"), F.lit(False)).alias("source_exists")
    )


def top_up_sample(catalog: DataFrame, trips: DataFrame, coded_10hz: DataFrame, quota: int = QUOTA, seed: int | str = 0,
                  layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Replacement epochs for subjects delivered below quota: subject_id, clip_id, n_before.

    Candidates are eligible epochs not yet delivered, with a known subject.
    Each subject with at least one delivered epoch and n_before < quota gets
    min(quota - n_before, candidates) of them, drawn by the seeded order.
    """
    delivered = attach_trips(delivered_stems(catalog, layout), trips)
    before = (
        delivered.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("n_before"))
        .where(F.col("n_before") < F.lit(quota))
    )
    pool = eligible_pool(catalog, trips, coded_10hz, layout)["pool"].where(F.col("subject_id").isNotNull())
    delivered_names = delivered.select(F.col("file").alias("_name"))
    name = F.concat(F.col("trip_label_share"), F.lit("_"), F.col("start_frame").cast("string"))
    candidates = pool.withColumn("_name", name).join(delivered_names, "_name", "left_anti")
    drawn = draw_per_group(candidates, "subject_id", "clip_id", quota, seed)
    return (
        drawn.join(before, "subject_id")
        .where(F.col("_draw") <= F.lit(quota) - F.col("n_before"))
        .select("subject_id", "clip_id", "n_before")
    )

