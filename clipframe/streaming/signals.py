"""Incremental landing of vehicle-bus rows into the trip frame table.

Each (in_path, line_no) is appended once. A micro-batch removes its own repeats
and what the table already has of the trips it touches, so a block of lines
that is sent again, however late, adds nothing, and no state grows with the
lines seen. A batch writes to partitions of its own and replaces only those, so
one that runs again after a failure leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.plans.common import output_dir
from clipframe.session import file_system
from clipframe.sources.signals import FRAME_TABLE_COLUMNS, ROWS_PER_CHUNK, ingest_trip_signals, trip_label_of, with_frame_keys
from clipframe.sources.tables import table_path
from clipframe.streaming.common import read_landing, run


def land_trip_signals(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all landed files not yet seen and return the frame table so far.

    ``out_dir`` holds the table (``trip_frames``, partitioned by trip and
    batch) and the checkpoint; calling again with the same ``out_dir`` resumes.
    """
    table = f"{out_dir}/trip_frames"
    rows = read_landing(spark, source, "can_trip_rows", pattern, max_files_per_trigger)
    schema = with_frame_keys(rows).select(*FRAME_TABLE_COLUMNS).schema.add("batch_id", "long")

    def landed() -> DataFrame:
        return spark.read.schema(schema).parquet(table)

    def exists() -> bool:
        system, path = file_system(spark, table)
        return system.exists(path)

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = ingest_trip_signals(batch)
        if exists():
            trips = batch.select(trip_label_of("in_path").alias("trip_label_share")).distinct()
            before = landed().where(F.col("batch_id") < batch_id).join(trips, "trip_label_share", "left_semi")
            new = new.join(before.select("trip_label_share", "in_path", "frame"), ["trip_label_share", "in_path", "frame"], "left_anti")
            # The join deals lines out singly; a trip's lines must meet again, or every task writes a file for every trip.
            new = new.repartition("trip_label_share", F.floor(F.col("frame") / ROWS_PER_CHUNK))
        (
            new.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("trip_label_share", "batch_id").parquet(table)
        )

    query = (
        rows.writeStream.foreachBatch(write_new)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/trip_frames")
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return (landed() if exists() else spark.createDataFrame([], schema)).select(*FRAME_TABLE_COLUMNS)


def stream_trip_signals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the ``can_trip_rows`` table incrementally into a fresh run folder."""
    out = output_dir(spark, out_dir, "stream-trip-signals")
    return land_trip_signals(spark, table_path(root, "can_trip_rows"), out)
