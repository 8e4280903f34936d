"""Reference SQL fragments (DuckDB dialect) shared by the queries' reference SQL.

Each fragment is a list of common table expressions over the source tables,
registered as views under their table names. The reference SQL states what a
query returns in plain relational terms (chained full joins, window numbering)
and serves as an independent check of the Spark plans.
"""

# Delivered epochs: distinct stems of '.mp4' files directly in the 2-panel folder.
DELIVERED_CTE = r"""
delivered AS (
  SELECT DISTINCT regexp_replace(regexp_extract(in_path, '[^/]*$'), '\.[^.]*$', '') AS file
  FROM clip_files
  WHERE starts_with(in_path, '/share/glance_delivery/videos/2-panel/')
    AND NOT contains(substr(in_path, length('/share/glance_delivery/videos/2-panel/') + 1), '/')
    AND regexp_matches(regexp_extract(in_path, '[^/]*$'), '[.]mp4$')
),
epochs AS (
  SELECT file,
         regexp_replace(file, '_[0-9]+$', '') AS trip_label_share,
         TRY_CAST(NULLIF(regexp_extract(file, '_([0-9]+)$', 1), '') AS BIGINT) AS start_frame
  FROM delivered
)"""

# Landed signal rows, one per (in_path, line_no), with trip, frame and automation level.
SIGNALS_CTE = r"""
signal_rows AS (
  SELECT in_path,
         regexp_replace(regexp_extract(in_path, '[^/]*$'), '\.csv$', '') AS trip_label_share,
         line_no - 1 AS frame,
         ts_micro, vehicle_speed_mph, steering_wheel_position_deg, lateral_acceleration,
         acc_active, lkas_mode,
         CASE WHEN lkas_mode IN (0, 1) AND acc_active = 0 THEN 'L0'
              WHEN lkas_mode IN (0, 1) AND acc_active = 1 THEN 'L1'
              ELSE 'L2' END AS automation_level
  FROM (SELECT *, row_number() OVER (PARTITION BY in_path, line_no) AS k FROM can_trip_rows) t
  WHERE k = 1
)"""

# Signal clip of every delivered epoch: trip rows with frame in [start, start + 599].
CLIPS_CTE = r"""
clips AS (
  SELECT e.file, s.frame, s.ts_micro, s.vehicle_speed_mph, s.steering_wheel_position_deg,
         s.automation_level, s.lateral_acceleration
  FROM signal_rows s
  JOIN epochs e ON s.trip_label_share = e.trip_label_share
   AND s.frame BETWEEN e.start_frame AND e.start_frame + 599
)"""

# 30 Hz label rows tagged with label set and epoch file.
LABELS_CTE = r"""
labels AS (
  SELECT in_path, line_no,
         CASE WHEN regexp_matches(in_path, '^/share/glance_delivery/annotation/archive/previous/[^/]+_glance\.csv$') THEN 'old'
              WHEN regexp_matches(in_path, '^/share/glance_delivery/annotation/archive/new/[^/]+_glance\.csv$') THEN 'new'
              WHEN regexp_matches(in_path, '^/share/glance_delivery/annotation/[^/]+_glance\.csv$') THEN 'mediation'
         END AS label_set,
         regexp_extract(in_path, '/([^/]+)_glance\.csv$', 1) AS file,
         frame, label
  FROM label_frames
  WHERE regexp_matches(in_path, '^/share/glance_delivery/annotation/(archive/(previous|new)/)?[^/]+_glance\.csv$')
)"""

# Four-way full outer join per delivered epoch, flagged, with source_rank.
ALIGNED_CTE = r"""
sig AS (SELECT *, TRUE AS p_s FROM clips),
o AS (SELECT file, frame, label AS old_label, TRUE AS p_o FROM labels
      WHERE label_set = 'old' AND file IN (SELECT file FROM delivered)),
n AS (SELECT file, frame, label AS new_label, TRUE AS p_n FROM labels
      WHERE label_set = 'new' AND file IN (SELECT file FROM delivered)),
m AS (SELECT file, frame, label AS mediation_label, TRUE AS p_m FROM labels
      WHERE label_set = 'mediation' AND file IN (SELECT file FROM delivered)),
j1 AS (
  SELECT coalesce(sig.file, o.file) AS file, coalesce(sig.frame, o.frame) AS frame,
         ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration,
         old_label, p_s, p_o
  FROM sig FULL JOIN o ON sig.file = o.file AND sig.frame = o.frame
),
j2 AS (
  SELECT coalesce(j1.file, n.file) AS file, coalesce(j1.frame, n.frame) AS frame,
         ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration,
         old_label, new_label, p_s, p_o, p_n
  FROM j1 FULL JOIN n ON j1.file = n.file AND j1.frame = n.frame
),
aligned AS (
  SELECT coalesce(j2.file, m.file) AS file, coalesce(j2.frame, m.frame) AS frame,
         ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration,
         old_label, new_label, mediation_label,
         (ts_micro IS NULL OR old_label IS NULL OR new_label IS NULL OR mediation_label IS NULL) AS bad_frame,
         old_label <> new_label AS bad_match,
         CAST(CASE WHEN p_s THEN 1 WHEN p_o THEN 2 WHEN p_n THEN 3 ELSE 4 END AS INTEGER) AS source_rank
  FROM j2 FULL JOIN m ON j2.file = m.file AND j2.frame = m.frame
)"""

# Disagreement worklist: number all aligned rows per epoch, then keep bad_match.
WORKLIST_CTE = r"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY source_rank, frame, old_label NULLS FIRST,
                                      new_label NULLS FIRST, mediation_label NULLS FIRST) AS media_frame FROM aligned
),
worklist AS (
  SELECT file, frame, media_frame,
         printf('%02d:%02d:%02d.%03d', (media_frame * 1000 // 30) // 3600000,
                ((media_frame * 1000 // 30) % 3600000) // 60000,
                ((media_frame * 1000 // 30) % 60000) // 1000,
                (media_frame * 1000 // 30) % 1000) AS media_time,
         old_label, new_label
  FROM numbered WHERE bad_match
)"""

# Current decision per (file, frame): latest decided_at among distinct normalized rows.
CURRENT_DECISIONS_CTE = r"""
decisions AS (
  SELECT file, frame, old_label, new_label,
         NULLIF(regexp_replace(mediated_label, '^\s+|\s+$', '', 'g'), '') AS decided,
         reviewer, decided_at
  FROM review_decisions
),
distinct_decisions AS (SELECT DISTINCT * FROM decisions),
current_decisions AS (
  SELECT file, frame, old_label, new_label, decided, reviewer, decided_at, n_versions FROM (
    SELECT *, count(*) OVER (PARTITION BY file, frame) AS n_versions,
           row_number() OVER (PARTITION BY file, frame
                              ORDER BY decided_at DESC, decided DESC NULLS LAST, reviewer DESC NULLS LAST,
                                       old_label DESC NULLS LAST, new_label DESC NULLS LAST) AS k
    FROM distinct_decisions) t
  WHERE k = 1
)"""

# Aligned rows with the current decision applied.
MEDIATED_CTE = r"""
mediated AS (
  SELECT a.*, d.decided,
         coalesce(d.decided, a.old_label) AS mediated_label,
         coalesce(d.old_label = d.decided, TRUE) AS old_label_match,
         coalesce(d.new_label = d.decided, TRUE) AS new_label_match
  FROM aligned a LEFT JOIN current_decisions d ON a.file = d.file AND a.frame = d.frame
)"""

# Trips lookup by label share.
DELIVERED_TRIPS_CTE = r"""
delivered_trips AS (
  SELECT e.file, e.trip_label_share, e.start_frame, t.trip_id, t.subject_id, t.fleet
  FROM epochs e LEFT JOIN trips t ON e.trip_label_share = t.trip_label_share
)"""


def with_ctes(*ctes: str, select: str) -> str:
    """Join CTE fragments into one WITH statement ending in ``select``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select.strip()


# Distinct catalog paths with name and stem.
PATHS_CTE = r"""
paths AS (
  SELECT DISTINCT in_path,
         regexp_extract(in_path, '[^/]*$') AS name,
         regexp_replace(regexp_extract(in_path, '[^/]*$'), '\.[^.]*$', '') AS file
  FROM clip_files WHERE in_path IS NOT NULL
)"""

# Earlier coded epochs with trip lookup.
CODED_CTE = r"""
coded AS (
  SELECT p.in_path, p.file,
         regexp_replace(p.file, '_glance$', '') AS clip_id,
         TRY_CAST(regexp_extract(regexp_replace(p.file, '_glance$', ''), '^([0-9]+)_([0-9]+)$', 1) AS BIGINT) AS trip_id,
         TRY_CAST(regexp_extract(regexp_replace(p.file, '_glance$', ''), '^([0-9]+)_([0-9]+)$', 2) AS BIGINT) AS start_frame
  FROM paths p
  WHERE starts_with(p.in_path, '/lab/glance_study/annotations_10Hz/glance_annotations/')
    AND NOT contains(substr(p.in_path, length('/lab/glance_study/annotations_10Hz/glance_annotations/') + 1), '/')
    AND regexp_matches(p.name, '_glance\.csv$')
    AND regexp_matches(regexp_replace(p.file, '_glance$', ''), '^[0-9]+_[0-9]+$')
),
coded_epochs AS (
  SELECT c.in_path, c.file, c.clip_id, c.trip_id, c.start_frame, t.trip_label_share, t.subject_id
  FROM coded c LEFT JOIN trips t ON c.trip_id = t.trip_id
)"""

# Filtered source videos of coded epochs, with panels and videos per clip.
VIDEOS_CTE = r"""
source_videos AS (
  SELECT in_path, file,
         CASE WHEN regexp_matches(file, '([0-9]+)_b?([0-9]+)$')
              THEN regexp_extract(file, '([0-9]+)_b?([0-9]+)$', 1) || '_' || regexp_extract(file, '([0-9]+)_b?([0-9]+)$', 2)
         END AS clip_id
  FROM paths
  WHERE starts_with(in_path, '/media/clips_for_analysis/')
    AND regexp_matches(name, '[.]mp4$')
    AND regexp_matches(lower(in_path), 'fleet_a')
    AND NOT regexp_matches(lower(in_path), 'baselines')
),
coded_videos AS (
  SELECT in_path, file, clip_id,
         CAST(CASE WHEN contains(in_path, 'reclip') THEN 2 ELSE 4 END AS INTEGER) AS panels,
         count(*) OVER (PARTITION BY clip_id) AS n_vids
  FROM source_videos WHERE clip_id IN (SELECT clip_id FROM coded_epochs)
),
paired AS (
  SELECT * FROM coded_epochs WHERE clip_id IN (SELECT clip_id FROM coded_videos WHERE n_vids = 2)
),
pool AS (
  SELECT * FROM paired WHERE in_path NOT IN (
    SELECT in_path FROM coded_10hz
    WHERE label IN ('Eyes Closed', 'No Eyes Visible', 'not_annotatable', 'not_annotated'))
)"""

# Export documents of one round (or all), expanded, summarized and pivoted. CTE
# names start with '@', replaced by a prefix so two rounds can sit in one query.
_EXPORTS_TEMPLATE = r"""
@docs AS (
  SELECT in_path, dataset, filename, segments, exported_at,
         CASE WHEN dataset = 'steering control' THEN 'steeringcontrol' ELSE dataset END AS dataset_norm,
         CASE WHEN regexp_matches(filename, '([0-9]+)_b?([0-9]+)\.mp4')
              THEN regexp_extract(filename, '([0-9]+)_b?([0-9]+)\.mp4', 1) || '_' || regexp_extract(filename, '([0-9]+)_b?([0-9]+)\.mp4', 2)
         END AS sample_id,
         regexp_replace(regexp_extract(in_path, '[^/]*$'), '\.json$', '') AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY in_path) AS k FROM annotation_exports
        WHERE __ROUND__) t WHERE k = 1
),
@documents AS (
  SELECT *,
         NULLIF(regexp_extract(dataset_norm, '(glance|steeringcontrol|secondarytasks)', 1), '') AS task,
         coalesce(TRY_CAST(NULLIF(regexp_extract(name, '[0-9]{8}_[0-9]{4}_[0-9]{1,10}_[b_]?(-?[0-9]+)', 1), '') AS BIGINT),
                  TRY_CAST(NULLIF(regexp_extract(name, '^[0-9]{1,10}_[b_]?(-?[0-9]+)', 1), '') AS BIGINT),
                  0) AS start_frame
  FROM @docs
),
@segs AS (
  SELECT in_path, dataset_norm, filename, sample_id, start_frame, s.label AS label, s.start AS seg_start, s."end" AS seg_end
  FROM (SELECT *, unnest(segments) AS s FROM @documents) u
  WHERE s.start IS NOT NULL AND s."end" IS NOT NULL AND s.start < s."end"
),
@frames AS (
  SELECT in_path, dataset_norm, filename, sample_id, start_frame + o AS frame, label
  FROM (SELECT *, unnest(range(seg_start, seg_end)) AS o FROM @segs) x
),
@summary AS (
  SELECT dataset_norm, sample_id,
         NULLIF(regexp_extract(dataset_norm, '(glance|steeringcontrol|secondarytasks)', 1), '') AS task,
         count(*) AS framecount, min(filename) AS filename,
         bool_and(coalesce(label IN ('No Eyes Visible', 'not_codable'), FALSE)) AS uncodable
  FROM @frames WHERE sample_id IS NOT NULL GROUP BY dataset_norm, sample_id
),
@pair_rank AS (
  SELECT sample_id, task, dataset_norm, filename,
         row_number() OVER (PARTITION BY sample_id, task ORDER BY n DESC, dataset_norm, filename) AS k
  FROM (SELECT sample_id, task, dataset_norm, filename, count(*) AS n FROM @summary WHERE task IS NOT NULL
        GROUP BY ALL) t
),
@unc_rank AS (
  SELECT sample_id, task, uncodable,
         row_number() OVER (PARTITION BY sample_id, task ORDER BY n DESC, uncodable) AS k
  FROM (SELECT sample_id, task, uncodable, count(*) AS n FROM @summary WHERE task IS NOT NULL
        AND uncodable IS NOT NULL GROUP BY ALL) t
),
@fc_rank AS (
  SELECT sample_id, task, framecount,
         row_number() OVER (PARTITION BY sample_id, task ORDER BY n DESC, framecount) AS k
  FROM (SELECT sample_id, task, framecount, count(*) AS n FROM @summary WHERE task IS NOT NULL
        AND framecount IS NOT NULL GROUP BY ALL) t
),
@per_task AS (
  SELECT p.sample_id, p.task, p.dataset_norm, p.filename, u.uncodable, f.framecount
  FROM (SELECT * FROM @pair_rank WHERE k = 1) p
  LEFT JOIN (SELECT * FROM @unc_rank WHERE k = 1) u ON p.sample_id = u.sample_id AND p.task = u.task
  LEFT JOIN (SELECT * FROM @fc_rank WHERE k = 1) f ON p.sample_id = f.sample_id AND p.task = f.task
),
@pivoted AS (
  SELECT s.sample_id,
         TRY_CAST(split_part(s.sample_id, '_', 1) AS BIGINT) AS trip_id,
         TRY_CAST(split_part(s.sample_id, '_', 2) AS BIGINT) AS start_frame,
         g.dataset_norm AS dataset_glance, g.filename AS filename_glance,
         g.uncodable AS uncodable_glance, g.framecount AS framecount_glance,
         sc.dataset_norm AS dataset_steeringcontrol, sc.filename AS filename_steeringcontrol,
         sc.uncodable AS uncodable_steeringcontrol, sc.framecount AS framecount_steeringcontrol,
         st.dataset_norm AS dataset_secondarytasks, st.filename AS filename_secondarytasks,
         st.uncodable AS uncodable_secondarytasks, st.framecount AS framecount_secondarytasks
  FROM (SELECT DISTINCT sample_id FROM @summary WHERE task IS NOT NULL) s
  LEFT JOIN @per_task g ON g.sample_id = s.sample_id AND g.task = 'glance'
  LEFT JOIN @per_task sc ON sc.sample_id = s.sample_id AND sc.task = 'steeringcontrol'
  LEFT JOIN @per_task st ON st.sample_id = s.sample_id AND st.task = 'secondarytasks'
),
@task_frames AS (
  SELECT f.sample_id, f.frame, f.label
  FROM @frames f JOIN @pivoted p
    ON f.sample_id = p.sample_id AND f.dataset_norm = p.dataset_glance AND f.filename = p.filename_glance
),
@round_labels AS (
  SELECT t.trip_label_share || '_' || CAST(TRY_CAST(split_part(f.sample_id, '_', 2) AS BIGINT) AS VARCHAR) AS file,
         f.frame, f.label
  FROM @task_frames f JOIN trips t ON t.trip_id = TRY_CAST(split_part(f.sample_id, '_', 1) AS BIGINT)
  WHERE t.trip_label_share || '_' || CAST(TRY_CAST(split_part(f.sample_id, '_', 2) AS BIGINT) AS VARCHAR)
        IN (SELECT file FROM delivered)
)"""


def exports_ctes(prefix: str = "", round_name: str | None = None) -> str:
    """Export CTEs with names prefixed by ``prefix``, limited to one round when given."""
    where = "TRUE" if round_name is None else f"starts_with(in_path, '/exports/annotation_tool/{round_name}/')"
    return _EXPORTS_TEMPLATE.replace("@", prefix).replace("__ROUND__", where)


EXPORTS_CTE = exports_ctes()
