"""Reference SQL (DuckDB) for the release and what it says about glances, over views named after the source tables."""

from clipframe.plans.reconcile_sql import _ALIGN
from clipframe.plans.shared_sql import CURRENT_DECISIONS_CTE, DELIVERED_TRIPS_CTE, MEDIATED_CTE, with_ctes

_MEDIATED = (*_ALIGN, CURRENT_DECISIONS_CTE, MEDIATED_CTE)

# NaN equals NaN in a GROUP BY, and NULL equals NULL.
RELEASED_CTE = """
variants AS (
  SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration,
         mediated_label AS label, bool_or(bad_frame) AS incomplete,
         bool_or(coalesce(bad_match, FALSE) AND decided IS NULL) AS unresolved
  FROM mediated GROUP BY ALL
),
released AS (
  SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration, label
  FROM (SELECT *, count(*) OVER w AS n, bool_or(incomplete OR unresolved) OVER w AS held FROM variants
        WINDOW w AS (PARTITION BY file, frame)) t
  WHERE n = 1 AND NOT held
)"""

GLANCES_CTE = r"""
targets AS (
  SELECT file, frame, min(target) AS target
  FROM (SELECT file, frame, NULLIF(lower(regexp_replace(mediated_label, '^\s+|\s+$', '', 'g')), '') AS target FROM mediated) t
  WHERE target IS NOT NULL GROUP BY file, frame HAVING count(DISTINCT target) = 1
),
starts AS (
  SELECT *, coalesce(lag(frame) OVER w = frame - 1 AND lag(target) OVER w = target, FALSE) AS goes_on
  FROM targets WINDOW w AS (PARTITION BY file ORDER BY frame)
),
glances AS (
  SELECT file, min(target) AS target, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS n_frames
  FROM (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY file ORDER BY frame) AS run FROM starts) t
  GROUP BY file, run
)"""

RELEASE_LABELLED_DATASET_SQL = with_ctes(*_MEDIATED, RELEASED_CTE, select="SELECT * FROM released")

GLANCE_EPISODES_SQL = with_ctes(
    *_MEDIATED, GLANCES_CTE, select="SELECT file, target, first_frame, last_frame, n_frames, n_frames / 30 AS duration_s FROM glances"
)

EYES_OFF_ROAD_SQL = with_ctes(
    *_MEDIATED, GLANCES_CTE, DELIVERED_TRIPS_CTE,
    """
seen AS (
  SELECT file, frame, target <> 'road_ahead' AS off FROM targets
  WHERE target NOT IN ('no eyes visible', 'not_codable', 'not_annotatable', 'not_annotated')
),
looks AS (
  SELECT file, count(*) AS n
  FROM (SELECT file, frame - row_number() OVER (PARTITION BY file ORDER BY frame) AS run FROM seen WHERE off) t GROUP BY file, run
),
subjects AS (SELECT DISTINCT file, subject_id FROM delivered_trips WHERE file IN (SELECT file FROM glances))""",
    select="""
SELECT s.subject_id, sum(coalesce(f.n, 0)) AS n_frames, sum(f.n_off) / NULLIF(sum(f.n), 0) AS off_share,
       sum(coalesce(l.n_looks, 0)) AS n_looks, sum(coalesce(l.n_long, 0)) AS n_long, max(l.longest) / 30 AS longest_s
FROM subjects s
LEFT JOIN (SELECT file, count(*) AS n, count(*) FILTER (WHERE off) AS n_off FROM seen GROUP BY file) f ON f.file = s.file
LEFT JOIN (SELECT file, count(*) AS n_looks, count(*) FILTER (WHERE n > 60) AS n_long, max(n) AS longest FROM looks GROUP BY file) l ON l.file = s.file
GROUP BY s.subject_id""",
)

GAZE_AROUND_AUTOMATION_CHANGES_SQL = with_ctes(
    *_MEDIATED, RELEASED_CTE,
    r"""
levels AS (
  SELECT trip_label_share, frame, automation_level AS to_level,
         lag(automation_level) OVER (PARTITION BY in_path ORDER BY frame) AS from_level
  FROM signal_rows WHERE acc_active IS NOT NULL AND lkas_mode IS NOT NULL
),
pairs AS (
  SELECT l.from_level, l.to_level, CAST(floor((r.frame - l.frame) / 30) AS BIGINT) AS offset_s, r.target
  FROM levels l
  JOIN epochs e ON e.trip_label_share = l.trip_label_share AND l.frame BETWEEN e.start_frame AND e.start_frame + 599
  JOIN (SELECT file, frame, NULLIF(lower(regexp_replace(label, '^\s+|\s+$', '', 'g')), '') AS target FROM released) r ON r.file = e.file
  WHERE l.from_level <> l.to_level AND r.target IS NOT NULL
)""",
    select="""
SELECT *, n_frames / sum(n_frames) OVER (PARTITION BY from_level, to_level, offset_s) AS share
FROM (SELECT from_level, to_level, offset_s, target, count(*) AS n_frames FROM pairs GROUP BY ALL) t""",
)
