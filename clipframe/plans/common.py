"""A study's tables and the derived frames that several jobs share.

``Study`` reads each source table with its declared schema and builds the
shared intermediate frames lazily. It holds plans, not data: nothing is
computed until a job writes or returns a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.operators import catalog as cat
from clipframe.operators import mediation as med
from clipframe.operators import reconcile as rec
from clipframe.operators import signals as sig
from clipframe.session import new_run_dir
from clipframe.sources.annotations import distinct_documents
from clipframe.sources.decisions import read_decisions
from clipframe.sources.labels import read_label_files
from clipframe.sources.signals import read_trip_frames
from clipframe.sources.tables import read_table
from clipframe.sources.writers import write_table


class Study:
    """Source tables of one tables folder and the frames derived from them.

    Signals come from the raw ``can_trip_rows`` or, where ``trip_frames`` names the frame
    table of the ingest job, from there.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT, trip_frames: str | None = None):
        self.trip_frames = trip_frames
        self.spark = spark
        self.root = root
        self.layout = layout

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def catalog(self) -> DataFrame:
        return self.table("clip_files")

    @property
    def exports(self) -> DataFrame:
        return self.table("annotation_exports")

    @property
    def coded_10hz(self) -> DataFrame:
        return self.table("coded_10hz")

    @property
    def label_frames(self) -> DataFrame:
        return self.table("label_frames")

    @property
    def can_trip_rows(self) -> DataFrame:
        return self.table("can_trip_rows")

    @property
    def review_decisions(self) -> DataFrame:
        return self.table("review_decisions")

    @cached_property
    def delivered(self) -> DataFrame:
        """Delivered epoch files (distinct 2-panel video stems)."""
        return cat.delivered_stems(self.catalog, self.layout)

    @cached_property
    def delivered_trips(self) -> DataFrame:
        return cat.attach_trips(self.delivered, self.trips)

    @cached_property
    def documents(self) -> DataFrame:
        return distinct_documents(self.exports)

    @cached_property
    def labels(self) -> DataFrame:
        return read_label_files(self.label_frames, self.layout)

    @cached_property
    def clip_rows(self) -> DataFrame:
        epochs = sig.epoch_windows(self.delivered)
        if self.trip_frames is None:
            return sig.clip_rows(self.can_trip_rows, epochs)
        return sig.clip_frame_rows(read_trip_frames(self.spark, self.trip_frames), epochs)

    @cached_property
    def clips(self) -> DataFrame:
        return sig.clip_trip_signals(self.clip_rows)

    @cached_property
    def aligned(self) -> DataFrame:
        return rec.align_frames(self.clip_rows, self.labels, self.delivered)

    @cached_property
    def worklist(self) -> DataFrame:
        return rec.disagreement_worklist(self.aligned)

    @cached_property
    def decisions(self) -> DataFrame:
        return read_decisions(self.review_decisions)

    @cached_property
    def current_decisions(self) -> DataFrame:
        return med.upsert_review_decisions(self.decisions)

    @cached_property
    def mediated(self) -> DataFrame:
        return med.mediate(self.aligned, self.current_decisions)


def compute_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` saved in a fresh run folder and read back, for results that are used twice."""
    path = write_table(df, new_run_dir(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The caller's output folder, or a fresh run folder under the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
