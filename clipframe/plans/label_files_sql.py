"""Reference SQL (DuckDB) for the export check, over views named after the source tables."""

from clipframe.plans.reconcile_sql import _ALIGN
from clipframe.plans.shared_sql import CURRENT_DECISIONS_CTE, MEDIATED_CTE, exports_ctes, with_ctes

WRITTEN_LABEL_FILES_SQL = with_ctes(
    *_ALIGN,
    CURRENT_DECISIONS_CTE,
    MEDIATED_CTE,
    exports_ctes("r1_", "round1"),
    exports_ctes("r2_", "review2"),
    select="""
SELECT 'previous_30Hz' AS label_set, file, frame, label FROM r1_round_labels
UNION ALL SELECT 'new_30Hz', file, frame, label FROM r2_round_labels
UNION ALL SELECT 'mediated', file, frame, mediated_label FROM mediated""",
)
