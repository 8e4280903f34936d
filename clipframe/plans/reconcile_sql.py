"""Reference SQL (DuckDB) for the reconcile reports, over views named after the source tables."""

from clipframe.plans.shared_sql import (
    ALIGNED_CTE,
    CLIPS_CTE,
    DELIVERED_CTE,
    LABELS_CTE,
    SIGNALS_CTE,
    WORKLIST_CTE,
    with_ctes,
)

_ALIGN = (DELIVERED_CTE, SIGNALS_CTE, CLIPS_CTE, LABELS_CTE, ALIGNED_CTE)

READ_LABEL_FILES_SQL = with_ctes(
    LABELS_CTE, select="SELECT in_path, line_no, label_set, file, frame, label FROM labels"
)

ALIGN_FRAMES_SQL = with_ctes(
    *_ALIGN,
    select="""
SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level,
       lateral_acceleration, old_label, new_label, mediation_label, bad_frame, bad_match, source_rank
FROM aligned""",
)

EPOCH_STATUS_SQL = with_ctes(
    *_ALIGN,
    select="""
SELECT file, count(*) AS n, bool_or(bad_frame) AS bad_frames,
       CASE WHEN bool_or(bad_match) THEN TRUE WHEN count(*) > count(bad_match) THEN NULL ELSE FALSE END AS bad_matches
FROM aligned GROUP BY file""",
)

DISAGREEMENT_WORKLIST_SQL = with_ctes(
    *_ALIGN, WORKLIST_CTE, select="SELECT file, frame, media_frame, media_time, old_label, new_label FROM worklist"
)

RECONCILE_LABEL_SETS_SQL = EPOCH_STATUS_SQL

BAD_FRAME_REASONS_SQL = with_ctes(
    *_ALIGN,
    select="""
SELECT file, count(*) AS n,
       count(*) FILTER (WHERE ts_micro IS NULL) AS n_no_signal,
       count(*) FILTER (WHERE old_label IS NULL) AS n_no_old,
       count(*) FILTER (WHERE new_label IS NULL) AS n_no_new,
       count(*) FILTER (WHERE mediation_label IS NULL) AS n_no_mediation
FROM aligned GROUP BY file""",
)

LABEL_CONFUSION_SQL = with_ctes(
    *_ALIGN,
    select="""
SELECT old_label, new_label, count(*) AS n FROM aligned
WHERE old_label IS NOT NULL AND new_label IS NOT NULL GROUP BY old_label, new_label""",
)

DUPLICATE_LABEL_FRAMES_SQL = with_ctes(
    LABELS_CTE,
    select="""
SELECT label_set, file, frame, count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM labels GROUP BY label_set, file, frame HAVING count(*) > 1""",
)

LABEL_VARIANTS_SQL = with_ctes(
    LABELS_CTE,
    select=r"""
SELECT label_set, norm, label, count(*) AS n
FROM (SELECT label_set, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS norm, label
      FROM labels WHERE label IS NOT NULL) t
WHERE norm IN (SELECT lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) FROM labels WHERE label IS NOT NULL
               GROUP BY 1 HAVING count(DISTINCT label) > 1)
GROUP BY label_set, norm, label""",
)
