"""Reference SQL (DuckDB) for the annotation reports, over views named after the source tables.

Frames are expanded one by one here, while the Spark plans summarize straight
from segments; agreement of the two is part of the check.
"""

from clipframe.plans.shared_sql import DELIVERED_CTE, DELIVERED_TRIPS_CTE, EXPORTS_CTE, exports_ctes, with_ctes

_ALL = (DELIVERED_CTE, EXPORTS_CTE)

PARSE_START_FRAME_SQL = with_ctes(*_ALL, select="SELECT in_path, name, start_frame FROM documents")

CLASSIFY_TASKS_SQL = """
SELECT dataset, dataset_norm, NULLIF(regexp_extract(dataset_norm, '(glance|steeringcontrol|secondarytasks)', 1), '') AS task
FROM (SELECT DISTINCT dataset,
             CASE WHEN dataset = 'steering control' THEN 'steeringcontrol' ELSE dataset END AS dataset_norm
      FROM annotation_exports) t"""

READ_ANNOTATIONS_SQL = with_ctes(*_ALL, select="SELECT in_path, dataset_norm, filename, sample_id, frame, label FROM frames")

SUMMARIZE_EPOCHS_SQL = with_ctes(
    *_ALL, select="SELECT dataset_norm, sample_id, task, framecount, filename, uncodable FROM summary"
)

PIVOT_TASKS_SQL = with_ctes(*_ALL, select="SELECT * FROM pivoted")

USABLE_EPOCHS_SQL = with_ctes(
    *_ALL,
    select="""
SELECT sample_id, framecount_glance FROM pivoted
WHERE uncodable_glance = FALSE AND uncodable_steeringcontrol = FALSE AND uncodable_secondarytasks = FALSE
  AND framecount_glance = framecount_steeringcontrol""",
)

TASK_FRAMES_SQL = with_ctes(*_ALL, select="SELECT sample_id, frame, label FROM task_frames")

INGEST_ANNOTATION_EXPORTS_SQL = with_ctes(
    DELIVERED_CTE, exports_ctes("r1_", "round1"), select="SELECT file, frame, label FROM r1_round_labels"
)

EXPORT_DUPLICATES_SQL = with_ctes(
    *_ALL,
    select="""
SELECT dataset_norm, filename, count(DISTINCT in_path) AS n_docs,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       first(in_path ORDER BY exported_at DESC, in_path DESC) AS latest_in_path
FROM documents GROUP BY dataset_norm, filename HAVING count(DISTINCT in_path) > 1""",
)

EXPORT_TASK_COVERAGE_SQL = with_ctes(
    *_ALL,
    select="""
SELECT t.trip_label_share || '_' || CAST(TRY_CAST(split_part(d.sample_id, '_', 2) AS BIGINT) AS VARCHAR) AS file,
       NULLIF(regexp_extract(d.in_path, '^/exports/annotation_tool/([^/]+)/', 1), '') AS round,
       d.task, count(DISTINCT d.in_path) AS n_docs
FROM documents d JOIN trips t ON t.trip_id = TRY_CAST(split_part(d.sample_id, '_', 1) AS BIGINT)
WHERE d.sample_id IS NOT NULL AND d.task IS NOT NULL
  AND t.trip_label_share || '_' || CAST(TRY_CAST(split_part(d.sample_id, '_', 2) AS BIGINT) AS VARCHAR)
      IN (SELECT file FROM delivered)
GROUP BY ALL""",
)

RECONCILE_EXPORT_ROUNDS_SQL = with_ctes(
    DELIVERED_CTE,
    exports_ctes("r1_", "round1"),
    exports_ctes("r2_", "review2"),
    select="""
SELECT coalesce(a.file, b.file) AS file, count(*) AS n,
       count(*) FILTER (WHERE b.file IS NULL) AS n_only_round1,
       count(*) FILTER (WHERE a.file IS NULL) AS n_only_review2,
       count(*) FILTER (WHERE a.file IS NOT NULL AND b.file IS NOT NULL AND a.label <> b.label) AS n_disagree,
       count(*) FILTER (WHERE a.file IS NOT NULL AND b.file IS NOT NULL AND (a.label IS NULL OR b.label IS NULL))
         AS n_null_label
FROM r1_round_labels a FULL JOIN r2_round_labels b ON a.file = b.file AND a.frame = b.frame
GROUP BY 1""",
)

UNCODABLE_DELIVERED_EPOCHS_SQL = with_ctes(
    *_ALL,
    DELIVERED_TRIPS_CTE,
    select="""
SELECT file, sample_id, reason FROM (
  SELECT dt.file, s.sample_id,
         CASE WHEN dt.trip_id IS NULL THEN 'no_trip'
              WHEN p.dataset_glance IS NULL THEN 'no_glance'
              WHEN p.uncodable_glance THEN 'uncodable' END AS reason
  FROM delivered_trips dt
  CROSS JOIN LATERAL (SELECT CASE WHEN dt.trip_id IS NOT NULL
                                  THEN CAST(dt.trip_id AS VARCHAR) || '_' || CAST(dt.start_frame AS VARCHAR)
                             END AS sample_id) s
  LEFT JOIN pivoted p ON p.sample_id = s.sample_id) t
WHERE reason IS NOT NULL""",
)
