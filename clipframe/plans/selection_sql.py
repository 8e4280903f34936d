"""Reference SQL (DuckDB) for the selection reports, over views named after the source tables."""

from clipframe.plans.shared_sql import CODED_CTE, PATHS_CTE, VIDEOS_CTE, with_ctes

CODED_LABEL_SETS_SQL = """
SELECT in_path,
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))), []) AS labels,
       count(DISTINCT line_no) AS n_lines,
       coalesce(bool_or(label IN ('Eyes Closed', 'No Eyes Visible', 'not_annotatable', 'not_annotated')), FALSE) AS blocked
FROM coded_10hz GROUP BY in_path"""

SCREEN_CODED_EPOCHS_SQL = with_ctes(
    PATHS_CTE,
    CODED_CTE,
    VIDEOS_CTE,
    select="SELECT in_path, file, clip_id, trip_id, start_frame, trip_label_share, subject_id FROM pool",
)

ELIGIBLE_SUBJECT_COUNTS_SQL = with_ctes(
    PATHS_CTE,
    CODED_CTE,
    VIDEOS_CTE,
    select="""
SELECT c.subject_id, count(*) AS n_coded,
       count(*) FILTER (WHERE c.clip_id IN (SELECT clip_id FROM paired)) AS n_paired,
       count(*) FILTER (WHERE c.clip_id IN (SELECT clip_id FROM pool)) AS n_eligible,
       count(*) FILTER (WHERE c.clip_id IN (SELECT clip_id FROM pool)) >= 12 AS qualifies
FROM coded_epochs c GROUP BY c.subject_id""",
)
