"""Reference SQL (DuckDB) for the audit job and cut list, over views named after the source tables."""

from clipframe.plans.shared_sql import DELIVERED_CTE, DELIVERED_TRIPS_CTE, PATHS_CTE, with_ctes

_FOUR = """
four AS (
  SELECT DISTINCT file FROM paths
  WHERE starts_with(in_path, '/share/glance_delivery/videos/4-panel/')
    AND NOT contains(substr(in_path, length('/share/glance_delivery/videos/4-panel/') + 1), '/')
    AND regexp_matches(name, '[.]mp4$')
),
missing AS (SELECT file FROM delivered WHERE file NOT IN (SELECT file FROM four))"""

AUDIT_DELIVERY_SQL = with_ctes(
    PATHS_CTE,
    DELIVERED_CTE,
    DELIVERED_TRIPS_CTE,
    _FOUR,
    select=r"""
SELECT 'quota' AS finding, subject_id, count(*) AS n, CAST(NULL AS VARCHAR) AS file, CAST(NULL AS VARCHAR) AS in_path
FROM delivered_trips GROUP BY subject_id HAVING count(*) <> 12
UNION ALL
SELECT 'orphan', NULL, NULL, file, in_path FROM (
  SELECT in_path, file, regexp_replace(file, '_\pL+$', '') AS file2 FROM paths
  WHERE starts_with(in_path, '/share/glance_delivery/')) c
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.file = c.file2)
UNION ALL
SELECT 'missing_4panel', NULL, NULL, file, NULL FROM missing""",
)

PLAN_VIDEO_CLIPS_SQL = with_ctes(
    PATHS_CTE,
    DELIVERED_CTE,
    _FOUR,
    select=r"""
SELECT file,
       '/media/subject_data/vids/' || regexp_replace(file, '_[0-9]+$', '') || '.mp4' AS vid_path,
       CASE WHEN sf IS NULL THEN NULL WHEN sf - 1 <= 0 THEN CAST(0 AS DOUBLE)
            ELSE CAST(((sf - 1) * 1000) // 30 AS DOUBLE) / 1000 END AS start_time,
       CAST(20 AS INTEGER) AS duration_s,
       '/share/glance_delivery/videos/4-panel/' || file || '.mp4' AS out_path
FROM (SELECT file, TRY_CAST(NULLIF(regexp_extract(file, '_([0-9]+)$', 1), '') AS BIGINT) AS sf FROM missing) m""",
)
