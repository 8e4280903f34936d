"""Reference SQL (DuckDB) for the mediation reports, over views named after the source tables."""

from clipframe.plans.shared_sql import (
    ALIGNED_CTE,
    CLIPS_CTE,
    CURRENT_DECISIONS_CTE,
    DELIVERED_CTE,
    DELIVERED_TRIPS_CTE,
    LABELS_CTE,
    MEDIATED_CTE,
    SIGNALS_CTE,
    WORKLIST_CTE,
    with_ctes,
)

_MEDIATED = (DELIVERED_CTE, SIGNALS_CTE, CLIPS_CTE, LABELS_CTE, ALIGNED_CTE, CURRENT_DECISIONS_CTE, MEDIATED_CTE)
_WORK = (DELIVERED_CTE, SIGNALS_CTE, CLIPS_CTE, LABELS_CTE, ALIGNED_CTE, WORKLIST_CTE, CURRENT_DECISIONS_CTE)

READ_DECISIONS_SQL = with_ctes(
    CURRENT_DECISIONS_CTE, select="SELECT file, frame, old_label, new_label, decided, reviewer, decided_at FROM decisions"
)

UPSERT_REVIEW_DECISIONS_SQL = with_ctes(CURRENT_DECISIONS_CTE, select="SELECT * FROM current_decisions")

APPLY_DECISIONS_SQL = with_ctes(
    *_MEDIATED,
    select="""
SELECT file, frame, old_label, new_label, bad_match, mediated_label, old_label_match, new_label_match FROM mediated""",
)


def _pct(cond: str) -> str:
    return f"round_even(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE {cond}) / count(*), 2)"


AGREEMENT_SUMMARY_SQL = with_ctes(
    *_MEDIATED,
    select=f"""
SELECT CASE WHEN count(bad_match) = count(*) THEN count(*) FILTER (WHERE bad_match) END AS bad_match_sum,
       CASE WHEN count(bad_match) = count(*) AND count(*) > 0 THEN {_pct('bad_match')} END AS bad_match_pct,
       CASE WHEN count(old_label_match) = count(*) THEN count(*) FILTER (WHERE old_label_match) END AS old_label_match_sum,
       CASE WHEN count(old_label_match) = count(*) AND count(*) > 0 THEN {_pct('old_label_match')} END
         AS old_label_match_pct,
       CASE WHEN count(new_label_match) = count(*) THEN count(*) FILTER (WHERE new_label_match) END AS new_label_match_sum,
       CASE WHEN count(new_label_match) = count(*) AND count(*) > 0 THEN {_pct('new_label_match')} END
         AS new_label_match_pct,
       count(*) FILTER (WHERE bad_match AND decided IS NULL) AS n_unresolved
FROM mediated""",
)

MEDIATE_FINAL_LABELS_SQL = with_ctes(*_MEDIATED, select="SELECT file, frame, mediated_label AS label FROM mediated")

LABELLED_FRAMES_SQL = with_ctes(
    *_MEDIATED,
    select="""
SELECT file, frame, ts_micro, vehicle_speed_mph, steering_wheel_position_deg, automation_level, lateral_acceleration,
       mediated_label AS label
FROM mediated""",
)

SUBJECT_AGREEMENT_SQL = with_ctes(
    *_MEDIATED,
    DELIVERED_TRIPS_CTE,
    select=f"""
SELECT dt.subject_id, count(*) AS n,
       count(*) FILTER (WHERE old_label_match) AS old_label_match_sum, {_pct('old_label_match')} AS old_label_match_pct,
       count(*) FILTER (WHERE new_label_match) AS new_label_match_sum, {_pct('new_label_match')} AS new_label_match_pct,
       count(*) FILTER (WHERE bad_match AND decided IS NULL) AS n_unresolved
FROM mediated m LEFT JOIN delivered_trips dt ON m.file = dt.file
GROUP BY dt.subject_id""",
)

UNRESOLVED_DISPUTES_SQL = with_ctes(
    *_WORK,
    select="""
SELECT w.file, w.frame, w.media_frame, w.old_label, w.new_label FROM worklist w
WHERE NOT EXISTS (SELECT 1 FROM current_decisions c
                  WHERE c.file = w.file AND c.frame = w.frame AND c.decided IS NOT NULL)""",
)

REVIEWER_SUMMARY_SQL = with_ctes(
    *_WORK,
    select="""
SELECT reviewer, count(*) AS n,
       count(*) FILTER (WHERE decided = old_label) AS n_old,
       count(*) FILTER (WHERE decided = new_label AND NOT coalesce(decided = old_label, FALSE)) AS n_new,
       count(*) FILTER (WHERE decided IS NOT NULL AND NOT coalesce(decided = old_label, FALSE)
                        AND NOT coalesce(decided = new_label, FALSE)) AS n_other,
       count(*) FILTER (WHERE decided IS NULL) AS n_blank
FROM current_decisions c
WHERE EXISTS (SELECT 1 FROM worklist w WHERE w.file = c.file AND w.frame = c.frame)
GROUP BY reviewer""",
)

STALE_DECISIONS_SQL = with_ctes(
    *_WORK,
    select="""
SELECT c.file, c.frame, c.reviewer, c.decided, c.decided_at,
       EXISTS (SELECT 1 FROM aligned a WHERE a.file = c.file AND a.frame = c.frame) AS aligned
FROM current_decisions c
WHERE NOT EXISTS (SELECT 1 FROM worklist w WHERE w.file = c.file AND w.frame = c.frame)""",
)
