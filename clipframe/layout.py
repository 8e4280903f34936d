"""Folder layout of a study: where each kind of file lives.

Every operator that looks files up by folder takes a ``Layout``; the defaults
describe the glance study's storage. Paths are compared exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    # Earlier 10 Hz glance label files, one per coded epoch.
    coded_labels: str = "/lab/glance_study/annotations_10Hz/glance_annotations"
    # Earlier 10 Hz vehicle-bus epoch files, '<clip_id>_can.csv'.
    can_epochs_10hz: str = "/lab/glance_study/CAN_epochs_10Hz"
    # Source videos of coded epochs (4-panel names with 'b', 2-panel under 'reclip').
    source_videos: str = "/media/clips_for_analysis"
    # Whole-trip videos to cut clips from, '<trip_label_share>.mp4'.
    trip_videos: str = "/media/subject_data/vids"
    # The delivery tree handed to the labelling partner.
    delivery: str = "/share/glance_delivery"
    # Annotation tool exports, '<round>/<dataset>/<name>.json'.
    exports: str = "/exports/annotation_tool"

    @property
    def videos_2panel(self) -> str:
        return f"{self.delivery}/videos/2-panel"

    @property
    def videos_4panel(self) -> str:
        return f"{self.delivery}/videos/4-panel"

    def videos_panel(self, panels: int) -> str:
        return f"{self.delivery}/videos/{panels}-panel"

    @property
    def annotation(self) -> str:
        return f"{self.delivery}/annotation"

    @property
    def label_set_folders(self) -> dict[str, str]:
        """30 Hz label file folder of each label set."""
        return {
            "old": f"{self.annotation}/archive/previous",
            "new": f"{self.annotation}/archive/new",
            "mediation": self.annotation,
        }

    @property
    def previous_10hz(self) -> str:
        return f"{self.annotation}/previous_10Hz"

    @property
    def delivered_can_10hz(self) -> str:
        return f"{self.delivery}/can_10Hz"

    def round_labels(self, round_name: str) -> str:
        """Output folder of the per-epoch 30 Hz labels of an export round."""
        sub = {"round1": "previous_30Hz", "review2": "new_30Hz"}.get(round_name, f"{round_name}_30Hz")
        return f"{self.annotation}/{sub}"

    @property
    def mediated(self) -> str:
        return f"{self.annotation}/mediated"


DEFAULT_LAYOUT = Layout()
