"""Reference SQL (DuckDB) for the signal reports, over views named after the source tables."""

from clipframe.plans.shared_sql import CLIPS_CTE, DELIVERED_CTE, SIGNALS_CTE, with_ctes

AUTOMATION_LEVEL_SQL = with_ctes(
    SIGNALS_CTE,
    select="""
SELECT s.in_path, s.frame + 1 AS line_no, s.acc_active, s.lkas_mode, s.automation_level FROM signal_rows s""",
)

INGEST_TRIP_SIGNALS_SQL = with_ctes(
    SIGNALS_CTE,
    select="""
SELECT in_path, trip_label_share, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg,
       lateral_acceleration, acc_active, lkas_mode, automation_level
FROM signal_rows""",
)

CLIP_TRIP_SIGNALS_SQL = with_ctes(
    DELIVERED_CTE,
    SIGNALS_CTE,
    CLIPS_CTE,
    select="""
SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration
FROM clips""",
)

SIGNAL_COVERAGE_SQL = with_ctes(
    DELIVERED_CTE,
    SIGNALS_CTE,
    CLIPS_CTE,
    select="""
SELECT d.file, count(c.frame) AS n_frames, min(c.frame) AS first_frame, max(c.frame) AS last_frame,
       600 - count(c.frame) AS n_missing, count(c.frame) < 600 AS short,
       count(*) FILTER (WHERE c.frame IS NOT NULL AND c.vehicle_speed_mph IS NULL) AS n_null_speed
FROM delivered d LEFT JOIN clips c ON c.file = d.file GROUP BY d.file""",
)

AUTOMATION_SHARE_PER_EPOCH_SQL = with_ctes(
    DELIVERED_CTE,
    SIGNALS_CTE,
    CLIPS_CTE,
    select="""
SELECT file, automation_level, n, n / sum(n) OVER (PARTITION BY file) AS share
FROM (SELECT file, automation_level, count(*) AS n FROM clips GROUP BY file, automation_level) t""",
)

# NaN is recognised by its text form: DuckDB's isnan and comparisons do not
# treat every stored NaN bit pattern alike.
EPOCH_SIGNAL_SUMMARY_SQL = with_ctes(
    DELIVERED_CTE,
    SIGNALS_CTE,
    CLIPS_CTE,
    select="""
SELECT file, automation_level, count(*) AS n_frames,
       count(*) FILTER (WHERE vehicle_speed_mph IS NULL) AS n_null_speed,
       min(vehicle_speed_mph) AS speed_min, max(vehicle_speed_mph) AS speed_max,
       min(steering_wheel_position_deg) AS steering_min, max(steering_wheel_position_deg) AS steering_max,
       min(lateral_acceleration) FILTER (WHERE lower(CAST(lateral_acceleration AS VARCHAR)) <> 'nan') AS lateral_min,
       max(lateral_acceleration) FILTER (WHERE lower(CAST(lateral_acceleration AS VARCHAR)) <> 'nan') AS lateral_max,
       count(*) FILTER (WHERE lower(CAST(lateral_acceleration AS VARCHAR)) = 'nan') AS n_nan_lateral
FROM clips GROUP BY file, automation_level""",
)

TRIP_CLOCK_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT in_path, line_no, ts_micro FROM can_trip_rows),
clocks AS (
  SELECT *, lag(ts_micro) OVER w AS before, first_value(ts_micro) OVER w AS ts0, first_value(line_no) OVER w AS line0
  FROM lines WHERE CAST(ts_micro AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
  WINDOW w AS (PARTITION BY in_path ORDER BY line_no)
),
drifts AS (
  SELECT in_path, count(*) FILTER (WHERE ts_micro < before) AS n_back,
         max(abs((ts_micro - ts0) / 1000000 - (line_no - line0) / 30)) AS max_drift_s
  FROM clocks GROUP BY in_path
)
SELECT l.in_path, count(*) AS n_lines, max(line_no) - min(line_no) + 1 - count(*) AS n_lost,
       coalesce(min(n_back), 0) AS n_back, min(max_drift_s) AS max_drift_s
FROM lines l LEFT JOIN drifts d ON l.in_path = d.in_path GROUP BY l.in_path"""
