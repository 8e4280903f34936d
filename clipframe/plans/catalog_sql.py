"""Reference SQL (DuckDB) for the catalog reports, over views named after the source tables."""

from clipframe.plans.shared_sql import (
    CODED_CTE,
    DELIVERED_CTE,
    DELIVERED_TRIPS_CTE,
    PATHS_CTE,
    VIDEOS_CTE,
    with_ctes,
)

LIST_FILES_SQL = with_ctes(
    PATHS_CTE,
    select=r"""
SELECT in_path, file FROM paths
WHERE starts_with(in_path, '/share/glance_delivery/videos/2-panel/')
  AND NOT contains(substr(in_path, length('/share/glance_delivery/videos/2-panel/') + 1), '/')
  AND regexp_matches(name, '[.]mp4$')""",
)

_KEYS = r"""
keys AS (
  SELECT *, regexp_replace(file, '_\pL+$', '') AS core FROM paths
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$')
              THEN regexp_extract(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$', 1) END AS d1,
         CASE WHEN regexp_matches(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$')
              THEN regexp_extract(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$', 2) END AS b,
         CASE WHEN regexp_matches(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$')
              THEN regexp_extract(core, '(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$', 3) END AS d2
  FROM keys
)"""

PARSE_CLIP_KEYS_SQL = with_ctes(
    PATHS_CTE,
    _KEYS,
    select="""
SELECT in_path, file, d1 || '_' || d2 AS clip_id, TRY_CAST(d1 AS BIGINT) AS trip_id,
       TRY_CAST(d2 AS BIGINT) AS start_frame, CASE WHEN d1 IS NOT NULL THEN b = 'b' END AS has_b
FROM parsed""",
)

CATALOG_SNAPSHOT_SQL = with_ctes(
    PATHS_CTE,
    _KEYS,
    select=r"""
SELECT c.in_path, c.file, c.size_bytes, c.modified_at,
       CASE WHEN contains(p.name, '.') THEN lower(regexp_extract(p.name, '\.([^.]*)$', 1)) END AS ext,
       p.d1 || '_' || p.d2 AS clip_id, TRY_CAST(p.d1 AS BIGINT) AS trip_id,
       TRY_CAST(p.d2 AS BIGINT) AS start_frame, CASE WHEN p.d1 IS NOT NULL THEN p.b = 'b' END AS has_b
FROM (SELECT *, row_number() OVER (PARTITION BY in_path) AS k FROM clip_files WHERE in_path IS NOT NULL) c
JOIN parsed p ON c.in_path = p.in_path
WHERE c.k = 1""",
)

FILTER_PATHS_SQL = with_ctes(
    PATHS_CTE,
    select="""
SELECT in_path, file FROM paths
WHERE starts_with(in_path, '/media/clips_for_analysis/')
  AND regexp_matches(name, '[.]mp4$')
  AND regexp_matches(lower(in_path), 'fleet_a')
  AND NOT regexp_matches(lower(in_path), 'baselines')""",
)

CODED_EPOCHS_SQL = with_ctes(
    PATHS_CTE,
    CODED_CTE,
    select="SELECT in_path, file, clip_id, trip_id, start_frame, trip_label_share, subject_id FROM coded_epochs",
)

CODED_VIDEOS_SQL = with_ctes(
    PATHS_CTE, CODED_CTE, VIDEOS_CTE, select="SELECT in_path, file, clip_id, panels, n_vids FROM coded_videos"
)

PAIRED_CLIPS_SQL = with_ctes(
    PATHS_CTE,
    CODED_CTE,
    VIDEOS_CTE,
    select="SELECT in_path, file, clip_id, trip_id, start_frame, trip_label_share, subject_id FROM paired",
)

ATTACH_TRIPS_SQL = with_ctes(
    DELIVERED_CTE,
    DELIVERED_TRIPS_CTE,
    select="SELECT file, trip_label_share, start_frame, trip_id, subject_id, fleet FROM delivered_trips",
)

DELIVERED_EPOCHS_SQL = with_ctes(
    DELIVERED_CTE,
    DELIVERED_TRIPS_CTE,
    select="""
SELECT file, trip_label_share, start_frame, trip_id, subject_id, n, n < 12 AS below_quota
FROM (SELECT *, count(*) OVER (PARTITION BY subject_id) AS n FROM delivered_trips) t""",
)

_FOUR = """
four AS (
  SELECT DISTINCT file FROM paths
  WHERE starts_with(in_path, '/share/glance_delivery/videos/4-panel/')
    AND NOT contains(substr(in_path, length('/share/glance_delivery/videos/4-panel/') + 1), '/')
    AND regexp_matches(name, '[.]mp4$')
)"""

FIND_MISSING_SQL = with_ctes(
    PATHS_CTE, DELIVERED_CTE, _FOUR, select="SELECT file FROM delivered WHERE file NOT IN (SELECT file FROM four)"
)

FIND_ORPHANS_SQL = with_ctes(
    PATHS_CTE,
    DELIVERED_CTE,
    select=r"""
SELECT in_path, file, file2 FROM (
  SELECT in_path, file, regexp_replace(file, '_\pL+$', '') AS file2 FROM paths
  WHERE starts_with(in_path, '/share/glance_delivery/')) c
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.file = c.file2)""",
)

MATCH_FILES_SQL = with_ctes(
    PATHS_CTE,
    DELIVERED_CTE,
    select="""
SELECT d.file, o.in_path AS old_path, n.in_path AS new_path, m.in_path AS mediation_path
FROM delivered d
LEFT JOIN paths o ON o.in_path = '/share/glance_delivery/annotation/archive/previous/' || d.file || '_glance.csv'
LEFT JOIN paths n ON n.in_path = '/share/glance_delivery/annotation/archive/new/' || d.file || '_glance.csv'
LEFT JOIN paths m ON m.in_path = '/share/glance_delivery/annotation/' || d.file || '_glance.csv'""",
)

EPOCH_ASSET_COVERAGE_SQL = with_ctes(
    PATHS_CTE,
    CODED_CTE,
    VIDEOS_CTE,
    DELIVERED_CTE,
    _FOUR,
    select="""
SELECT c.clip_id, c.subject_id,
       c.in_path IN (SELECT in_path FROM coded_10hz) AS has_label_rows,
       EXISTS (SELECT 1 FROM paths p WHERE p.in_path = '/lab/glance_study/CAN_epochs_10Hz/' || c.clip_id || '_can.csv')
         AS has_can_10hz,
       EXISTS (SELECT 1 FROM coded_videos v WHERE v.clip_id = c.clip_id AND v.panels = 4) AS has_4panel_source,
       EXISTS (SELECT 1 FROM coded_videos v WHERE v.clip_id = c.clip_id AND v.panels = 2) AS has_2panel_source,
       coalesce(EXISTS (SELECT 1 FROM delivered d
                        WHERE d.file = c.trip_label_share || '_' || CAST(c.start_frame AS VARCHAR)), FALSE) AS is_delivered,
       coalesce(EXISTS (SELECT 1 FROM four f
                        WHERE f.file = c.trip_label_share || '_' || CAST(c.start_frame AS VARCHAR)), FALSE)
         AS has_4panel_delivered
FROM coded_epochs c""",
)
