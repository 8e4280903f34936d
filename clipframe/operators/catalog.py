"""Catalog steps: which clips exist, where, and which belong to the delivery.

All inputs are the file catalog (``in_path`` rows), the trips dimension and
landed label rows. Membership tests are semi and anti joins, so NULL keys never
match and the result is never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.names import (
    WORD_SUFFIX,
    clip_keys,
    extension_of,
    split_delivered,
    stem_of,
    video_clip_id,
)
from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.sources.catalog import distinct_paths, list_files, under

MP4 = r"[.]mp4$"


def parse_clip_keys(catalog: DataFrame) -> DataFrame:
    """Clip keys of every distinct catalog path: in_path, file, clip_id, trip_id, start_frame, has_b."""
    paths = distinct_paths(catalog)
    return paths.select("in_path", "file", *[c.alias(n) for n, c in clip_keys("file").items()])


def catalog_snapshot(catalog: DataFrame) -> DataFrame:
    """Clean catalog: one row per distinct in_path, typed, with ext and clip keys.

    Rows with equal in_path are copies of one crawl entry, so one is kept.
    Unparseable names and zero-byte files stay, with NULL keys.
    """
    one = catalog.where(F.col("in_path").isNotNull()).dropDuplicates(["in_path"])
    return one.select(
        "in_path",
        "file",
        "size_bytes",
        "modified_at",
        extension_of("in_path").alias("ext"),
        *[c.alias(n) for n, c in clip_keys(stem_of("in_path")).items()],
    )


def filter_paths(
    catalog: DataFrame,
    include: str = "fleet_a",
    exclude: str | None = "baselines",
    root: str = DEFAULT_LAYOUT.source_videos,
    pattern: str = MP4,
) -> DataFrame:
    """Source videos under ``root`` (any depth) whose lower-cased path matches
    ``include`` and not ``exclude``: distinct (in_path, file)."""
    videos = list_files(catalog, root, pattern, recursive=True)
    low = F.lower(F.col("in_path"))
    keep = low.rlike(include)
    if exclude:
        keep = keep & ~low.rlike(exclude)
    return videos.where(keep)


def delivered_stems(catalog: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Delivered epochs: distinct stems of '.mp4' files directly in the 2-panel folder."""
    return list_files(catalog, layout.videos_2panel, MP4).select("file").distinct()


def attach_trips(delivered: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered epochs with trip_label_share, start_frame and the trip's id, subject and fleet.

    A left lookup on the exact trip_label_share; unmatched epochs keep NULLs.
    The trips dimension is small and is broadcast by Spark's size check.
    """
    keyed = delivered.select("file", *[c.alias(n) for n, c in split_delivered("file").items()])
    lookup = trips.select("trip_label_share", "trip_id", "subject_id", "fleet").where(
        F.col("trip_label_share").isNotNull()
    ).dropDuplicates(["trip_label_share"])
    return keyed.join(lookup, "trip_label_share", "left").select(
        "file", "trip_label_share", "start_frame", "trip_id", "subject_id", "fleet"
    )


def delivered_epochs(catalog: DataFrame, trips: DataFrame, quota: int = 12, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each delivered epoch with n = delivered epochs of its subject and below_quota = n < quota.

    NULL subjects count as one group. Counts are aggregated (partially, before
    the shuffle) and joined back with a null-safe key, so a subject with very
    many epochs is never gathered into one task.
    """
    epochs = attach_trips(delivered_stems(catalog, layout), trips)
    counts = epochs.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("subject_id", "_subject")
    joined = epochs.join(counts, epochs["subject_id"].eqNullSafe(counts["_subject"]), "left")
    return joined.select(
        "file",
        "trip_label_share",
        "start_frame",
        "trip_id",
        "subject_id",
        "n",
        (F.col("n") < F.lit(quota)).alias("below_quota"),
    )


def find_missing(catalog: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Delivered epochs without a 4-panel video of the same stem."""
    four = list_files(catalog, layout.videos_4panel, MP4).select("file")
    return delivered_stems(catalog, layout).join(four, "file", "left_anti")


def find_orphans(catalog: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Files anywhere in the delivery tree whose stem, less one trailing '_' + letters
    suffix, is not a delivered epoch. Reports only."""
    candidates = distinct_paths(catalog).where(under("in_path", layout.delivery, True))
    candidates = candidates.select("in_path", "file", F.regexp_replace("file", WORD_SUFFIX, "").alias("file2"))
    delivered = delivered_stems(catalog, layout).withColumnRenamed("file", "file2")
    return candidates.join(delivered, "file2", "left_anti").select("in_path", "file", "file2")


def match_files(catalog: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per delivered epoch, the catalog path of its old, new and mediation label file (NULL if absent)."""
    epochs = delivered_stems(catalog, layout)
    paths = distinct_paths(catalog).select("in_path")
    out = epochs
    for name, folder in layout.label_set_folders.items():
        expected = F.concat(F.lit(folder + "/"), F.col("file"), F.lit("_glance.csv"))
        found = (
            epochs.select("file", expected.alias("in_path"))
            .join(paths, "in_path", "left_semi")
            .withColumnRenamed("in_path", f"{name}_path")
        )
        out = out.join(found, "file", "left")
    return out.select("file", "old_path", "new_path", "mediation_path")


def coded_epochs(catalog: DataFrame, trips: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Earlier coded epochs: '<trip>_<start>_glance.csv' files directly in the coded folder,
    with clip keys and the trip's label and subject (NULL when the trip is absent)."""
    files = list_files(catalog, layout.coded_labels, r"_glance\.csv$")
    core = F.regexp_replace("file", r"_glance$", "")
    pattern = r"^([0-9]+)_([0-9]+)$"
    coded = files.where(core.rlike(pattern)).select(
        "in_path",
        "file",
        core.alias("clip_id"),
        F.regexp_extract(core, pattern, 1).try_cast("bigint").alias("trip_id"),
        F.regexp_extract(core, pattern, 2).try_cast("bigint").alias("start_frame"),
    )
    lookup = trips.select("trip_id", "trip_label_share", "subject_id").where(F.col("trip_id").isNotNull()).dropDuplicates(
        ["trip_id"]
    )
    return coded.join(lookup, "trip_id", "left").select(
        "in_path", "file", "clip_id", "trip_id", "start_frame", "trip_label_share", "subject_id"
    )


def coded_videos(
    catalog: DataFrame,
    coded: DataFrame,
    include: str = "fleet_a",
    exclude: str | None = "baselines",
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Filtered source videos of coded epochs with panels and n_vids per clip.

    panels is 2 for paths containing 'reclip', else 4. n_vids counts distinct
    kept video paths of the clip; it is aggregated and joined back rather than
    computed with a window, so a clip with many copies stays cheap.
    """
    videos = filter_paths(catalog, include, exclude, layout.source_videos)
    videos = videos.withColumn("clip_id", video_clip_id("file")).join(
        coded.select("clip_id").distinct(), "clip_id", "left_semi"
    )
    counts = videos.groupBy("clip_id").agg(F.count(F.lit(1)).alias("n_vids"))
    return videos.join(counts, "clip_id").select(
        "in_path",
        "file",
        "clip_id",
        F.when(F.col("in_path").contains("reclip"), F.lit(2)).otherwise(F.lit(4)).alias("panels"),
        "n_vids",
    )


def paired_clips(coded: DataFrame, videos: DataFrame, n: int = 2) -> DataFrame:
    """Coded epochs whose clip has exactly ``n`` filtered videos (layouts are not checked)."""
    pairs = videos.where(F.col("n_vids") == F.lit(n)).select("clip_id").distinct()
    return coded.join(pairs, "clip_id", "left_semi").select(*coded.columns)


def epoch_asset_coverage(
    catalog: DataFrame,
    trips: DataFrame,
    coded_10hz: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Which assets each coded epoch has; every flag is true or false, never NULL."""
    coded = coded_epochs(catalog, trips, layout)
    videos = coded_videos(catalog, coded, layout=layout)
    paths = distinct_paths(catalog).select("in_path")
    label_paths = coded_10hz.select("in_path").distinct().withColumn("has_label_rows", F.lit(True))
    can = (
        paths.where(under("in_path", layout.can_epochs_10hz, False))
        .select(F.regexp_extract("in_path", r"/([^/]*)_can\.csv$", 1).alias("clip_id"))
        .where(F.col("clip_id") != "")
        .distinct()
        .withColumn("has_can_10hz", F.lit(True))
    )
    layouts = videos.groupBy("clip_id").agg(
        F.bool_or(F.col("panels") == 4).alias("has_4panel_source"),
        F.bool_or(F.col("panels") == 2).alias("has_2panel_source"),
    )
    two = delivered_stems(catalog, layout).withColumn("is_delivered", F.lit(True))
    four = (
        list_files(catalog, layout.videos_4panel, MP4).select("file").distinct().withColumn("has_4panel_delivered", F.lit(True))
    )
    delivered_name = F.concat(F.col("trip_label_share"), F.lit("_"), F.col("start_frame").cast("string"))
    out = (
        coded.withColumn("_delivered", delivered_name)
        .join(label_paths, "in_path", "left")
        .join(can, "clip_id", "left")
        .join(layouts, "clip_id", "left")
        .join(two, F.col("_delivered") == two["file"], "left")
        .drop(two["file"])
        .join(four, F.col("_delivered") == four["file"], "left")
        .drop(four["file"])
    )
    flags = ["has_label_rows", "has_can_10hz", "has_4panel_source", "has_2panel_source", "is_delivered", "has_4panel_delivered"]
    return out.select("clip_id", "subject_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
