"""clipframe: frame-level labelled datasets from recorded trips, built on Spark.

The library turns a file catalog, trip metadata, annotation exports, label
files, vehicle-bus signals and reviewer decisions into per-frame labelled
tables. Every step is a plain ``DataFrame -> DataFrame`` function so that
Catalyst plans the whole flow; the subpackages are:

- ``functions``: column expressions (name parsing, time codes, null logic).
- ``sources``: table schemas, readers and writers.
- ``operators``: the table-level steps (catalog, selection, signals,
  annotations, reconciliation, mediation).
- ``plans``: jobs over a folder of tables, one function per job or report.
- ``streaming``: incremental versions of the landing and merge jobs.
"""

__version__ = "0.1.0"
