"""Annotation exports to per-epoch labels.

Documents are summarized per (dataset, clip) straight from their segments:
a valid segment [start, end) covers end - start frames, so frame counts and
the all-uncodable test need no per-frame expansion. Only the documents chosen
for a clip's glance task are expanded to frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.logic import TASKS, UNCODABLE_LABELS, is_one_of
from clipframe.functions.names import sample_parts, start_frame_of_document
from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.sources.annotations import (
    dataset_norm,
    distinct_documents,
    document_name,
    expand_segments,
    valid_segments,
)

TASK_PATTERN = "(" + "|".join(TASKS) + ")"


def task_of(col: str = "dataset_norm") -> F.Column:
    """First task name found in a normalized dataset name, else NULL."""
    hit = F.regexp_extract(F.col(col), TASK_PATTERN, 1)
    return F.when(hit != F.lit(""), hit)


def classify_tasks(exports: DataFrame) -> DataFrame:
    """One row per dataset name: dataset_norm and task."""
    datasets = exports.select("dataset").distinct().withColumn("dataset_norm", dataset_norm())
    return datasets.select("dataset", "dataset_norm", task_of().alias("task"))


def parse_start_frame(exports: DataFrame) -> DataFrame:
    """Signed start frame of every distinct document: in_path, name, start_frame."""
    docs = exports.select("in_path").distinct()
    return docs.select("in_path", document_name().alias("name"), start_frame_of_document(document_name()).alias("start_frame"))


def summarize_epochs(documents: DataFrame, uncodable: tuple[str, ...] = UNCODABLE_LABELS) -> DataFrame:
    """Per (dataset_norm, sample_id): task, framecount, smallest filename, all-uncodable flag.

    ``documents`` are distinct documents with keys (``distinct_documents``).
    Counts cover all documents of the pair, re-exports included; a NULL label
    makes ``uncodable`` false.
    """
    segs = valid_segments(documents.where(F.col("sample_id").isNotNull()))
    return segs.groupBy("dataset_norm", "sample_id").agg(
        task_of().alias("task"),
        F.sum(F.col("end") - F.col("start")).cast("bigint").alias("framecount"),
        F.min("filename").alias("filename"),
        F.bool_and(is_one_of("label", uncodable)).alias("uncodable"),
    ).select("dataset_norm", "sample_id", "task", "framecount", "filename", "uncodable")


def pivot_tasks(summary: DataFrame, tasks: tuple[str, ...] = TASKS) -> DataFrame:
    """One row per clip with each task's dataset, file name, uncodable flag and frame count.

    Each value is the most frequent among the clip's summaries of that task,
    ties to the smallest; dataset and file name are taken together as a pair.
    Tasks are a fixed list, so the plan never scans data to find columns.
    """
    aggs = []
    for t in tasks:
        of_task = F.col("task") == F.lit(t)
        pair = F.mode(F.when(of_task, F.struct("dataset_norm", "filename")), deterministic=True)
        aggs += [
            pair.alias(f"_pair_{t}"),
            F.mode(F.when(of_task, F.col("uncodable")), deterministic=True).alias(f"uncodable_{t}"),
            F.mode(F.when(of_task, F.col("framecount")), deterministic=True).alias(f"framecount_{t}"),
        ]
    wide = summary.where(F.col("task").isNotNull()).groupBy("sample_id").agg(*aggs)
    parts = sample_parts("sample_id")
    cols = [F.col("sample_id"), parts["trip_id"].alias("trip_id"), parts["start_frame"].alias("start_frame")]
    for t in tasks:
        cols += [
            F.col(f"_pair_{t}.dataset_norm").alias(f"dataset_{t}"),
            F.col(f"_pair_{t}.filename").alias(f"filename_{t}"),
            F.col(f"uncodable_{t}"),
            F.col(f"framecount_{t}"),
        ]
    return wide.select(*cols)


def usable_epochs(pivot: DataFrame) -> DataFrame:
    """Clips with every task present and codable, and equal glance and steering frame counts."""
    ok = (
        (F.col("uncodable_glance") == F.lit(False))
        & (F.col("uncodable_steeringcontrol") == F.lit(False))
        & (F.col("uncodable_secondarytasks") == F.lit(False))
        & (F.col("framecount_glance") == F.col("framecount_steeringcontrol"))
    )
    return pivot.where(ok).select("sample_id", "framecount_glance")


def task_frames(documents: DataFrame, pivot: DataFrame, task: str = "glance",
                columns: Sequence[str] = ("sample_id", "frame", "label")) -> DataFrame:
    """Frames of the dataset and video chosen for each clip's task, as ``columns``.

    Only the chosen documents are expanded; all re-exports of the pair count.
    """
    chosen = pivot.where(F.col(f"dataset_{task}").isNotNull()).select(
        "sample_id",
        F.col(f"dataset_{task}").alias("dataset_norm"),
        F.col(f"filename_{task}").alias("filename"),
    )
    docs = documents.join(chosen, ["sample_id", "dataset_norm", "filename"], "left_semi")
    return expand_segments(valid_segments(docs)).select(*columns)


def round_documents(exports: DataFrame, round_name: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct documents of one export round (in_path under '<exports>/<round>/')."""
    prefix = f"{layout.exports}/{round_name}/"
    return distinct_documents(exports.where(F.col("in_path").startswith(prefix)))


def ingest_round(exports: DataFrame, trips: DataFrame, delivered: DataFrame, round_name: str,
                 layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Glance labels of one export round for delivered epochs: file, frame, label (a multiset)."""
    docs = delivered_documents(round_documents(exports, round_name, layout), trips, delivered)
    return task_frames(docs, pivot_tasks(summarize_epochs(docs)), columns=("file", "frame", "label"))


def delivered_documents(documents: DataFrame, trips: DataFrame, delivered: DataFrame) -> DataFrame:
    """Documents of delivered epochs, with the epoch's ``file``."""
    lookup = trips.select("trip_id", "trip_label_share").where(F.col("trip_id").isNotNull()).dropDuplicates(["trip_id"])
    keys = documents.select("sample_id").distinct().withColumns(sample_parts("sample_id"))
    file = F.concat(F.col("trip_label_share"), F.lit("_"), F.col("start_frame").cast("string"))
    named = keys.join(lookup, "trip_id").select("sample_id", file.alias("file"))
    return documents.join(named.join(delivered.select("file"), "file", "left_semi"), "sample_id")


def export_duplicates(documents: DataFrame) -> DataFrame:
    """(dataset_norm, filename) exported under more than one document name."""
    return (
        documents.groupBy("dataset_norm", "filename")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
            F.max(F.struct("exported_at", "in_path")).getField("in_path").alias("latest_in_path"),
        )
        .where(F.col("n_docs") > 1)
    )


def export_task_coverage(documents: DataFrame, trips: DataFrame, delivered: DataFrame,
                         layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per delivered epoch, export round and task: number of distinct export documents."""
    round_re = "^" + layout.exports.replace(".", r"\.") + r"/([^/]+)/"
    docs = documents.where(F.col("sample_id").isNotNull()).withColumn("task", task_of()).where(F.col("task").isNotNull())
    docs = docs.withColumn("round", F.regexp_extract("in_path", round_re, 1)).withColumn(
        "round", F.when(F.col("round") != "", F.col("round"))
    ).withColumns(sample_parts("sample_id"))
    lookup = trips.select("trip_id", "trip_label_share").where(F.col("trip_id").isNotNull()).dropDuplicates(["trip_id"])
    named = docs.join(lookup, "trip_id").withColumn(
        "file", F.concat(F.col("trip_label_share"), F.lit("_"), F.col("start_frame").cast("string"))
    )
    return (
        named.join(delivered.select("file"), "file", "left_semi")
        .groupBy("file", "round", "task")
        .agg(F.count_distinct("in_path").alias("n_docs"))
    )


def reconcile_export_rounds(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per epoch file, compare two rounds' labels joined on (file, frame), without forming pairs.

    The full outer join multiplies repeated frames; its counts follow from
    per-(file, frame, label) row counts a_l and b_l: joined rows a*b (or the
    one side present), disagreements nnA*nnB - sum(a_l*b_l) over non-NULL
    labels, and NULL-label rows a*b - nnA*nnB. Each grouping aggregates
    partially before its shuffle, so neither a frame repeated many times nor a
    large epoch is gathered raw in one task.
    """
    stacked = first.select("file", "frame", "label", F.lit(1).alias("_src")).unionByName(
        second.select("file", "frame", "label", F.lit(2).alias("_src"))
    )
    per_label = stacked.groupBy("file", "frame", "label").agg(
        F.count_if(F.col("_src") == 1).alias("_a"), F.count_if(F.col("_src") == 2).alias("_b")
    )
    nn = F.col("label").isNotNull()
    per_frame = per_label.groupBy("file", "frame").agg(
        F.sum("_a").alias("a"),
        F.sum("_b").alias("b"),
        F.sum(F.when(nn, F.col("_a")).otherwise(0)).alias("nna"),
        F.sum(F.when(nn, F.col("_b")).otherwise(0)).alias("nnb"),
        F.sum(F.when(nn, F.col("_a") * F.col("_b")).otherwise(0)).alias("same"),
    )
    both = (F.col("a") > 0) & (F.col("b") > 0)
    return per_frame.groupBy("file").agg(
        F.sum(F.when(both, F.col("a") * F.col("b")).otherwise(F.col("a") + F.col("b"))).cast("bigint").alias("n"),
        F.sum(F.when(F.col("b") == 0, F.col("a")).otherwise(0)).cast("bigint").alias("n_only_round1"),
        F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)).cast("bigint").alias("n_only_review2"),
        F.sum(F.when(both, F.col("nna") * F.col("nnb") - F.col("same")).otherwise(0)).cast("bigint").alias("n_disagree"),
        F.sum(F.when(both, F.col("a") * F.col("b") - F.col("nna") * F.col("nnb")).otherwise(0)).cast("bigint").alias(
            "n_null_label"
        ),
    )


def uncodable_delivered_epochs(epochs: DataFrame, pivot: DataFrame) -> DataFrame:
    """Delivered epochs whose chosen glance annotation is all uncodable, missing, or whose trip is unknown.

    ``epochs`` are delivered epochs with trips attached (``attach_trips``).
    """
    keyed = epochs.withColumn(
        "sample_id",
        F.when(
            F.col("trip_id").isNotNull(),
            F.concat(F.col("trip_id").cast("string"), F.lit("_"), F.col("start_frame").cast("string")),
        ),
    )
    glance = pivot.select("sample_id", "dataset_glance", "uncodable_glance")
    joined = keyed.join(glance, "sample_id", "left")
    reason = (
        F.when(F.col("trip_id").isNull(), F.lit("no_trip"))
        .when(F.col("dataset_glance").isNull(), F.lit("no_glance"))
        .when(F.col("uncodable_glance"), F.lit("uncodable"))
    )
    return joined.select("file", "sample_id", reason.alias("reason")).where(F.col("reason").isNotNull())
