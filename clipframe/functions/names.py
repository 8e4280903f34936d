"""Keys carried in file names.

A clip (epoch) is named by trip and start frame, ``<trip_id>_<start_frame>``;
video names may put ``b`` before the frame, label files end in ``_glance`` and
signal files in ``_can``. Delivered files use the outward trip label instead of
the trip id: ``<trip_label_share>_<start_frame>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing "_" plus letters only (Unicode letters), e.g. "_glance", "_can".
WORD_SUFFIX = r"_\p{L}+$"
# Trip id and start frame at the end of a name, optional "b" before the frame.
CLIP_TAIL = r"(?:^|[^0-9])([0-9]+)_(b?)([0-9]+)$"
# Delivered names end in "_<digits>", the start frame.
START_TAIL = r"_([0-9]+)$"
# Clip id right before ".mp4" in an annotated video's file name.
VIDEO_SAMPLE = r"([0-9]+)_b?([0-9]+)\.mp4"
# Export document names: long form "<yyyymmdd>_<hhmm>_<trip>_[b_]<start>"
# and short form "<trip>_[b_]<start>"; the start frame may be negative.
LONG_START = r"[0-9]{8}_[0-9]{4}_[0-9]{1,10}_[b_]?(-?[0-9]+)"
SHORT_START = r"^[0-9]{1,10}_[b_]?(-?[0-9]+)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_of(path: str | Column) -> Column:
    """File name: the part of a path after its last '/'."""
    return F.substring_index(_c(path), "/", -1)


def strip_suffix(s: Column, suffix: str) -> Column:
    """``s`` without a trailing ``suffix`` (unchanged when it does not end in it)."""
    return F.when(s.endswith(suffix), s.substr(F.lit(1), F.length(s) - F.lit(len(suffix)))).otherwise(s)


def stem_of(path: str | Column) -> Column:
    """File name without its last '.extension'; a name without a dot is its own stem."""
    name = name_of(path)
    ext = F.substring_index(name, ".", -1)
    return F.when(name.contains("."), name.substr(F.lit(1), F.length(name) - F.length(ext) - F.lit(1))).otherwise(name)


def extension_of(path: str | Column) -> Column:
    """Lower-cased text after the last '.' of the name, NULL when there is no dot."""
    name = name_of(path)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def strip_word_suffix(name: str | Column) -> Column:
    """Remove one trailing '_' plus letters, e.g. '1001_300_glance' -> '1001_300'."""
    return F.regexp_replace(_c(name), WORD_SUFFIX, "")


def _extract_or_null(s: Column, pattern: str, group: int) -> Column:
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, group))


def clip_keys(stem: str | Column) -> dict[str, Column]:
    """Clip keys of a file stem: clip_id, trip_id, start_frame, has_b.

    One word suffix is stripped, then the stem must end in D1 '_' D2 or
    D1 '_b' D2 (ASCII digit runs, D1 not preceded by a digit). The clip id never
    carries the 'b'. All four keys are NULL when the stem holds no clip id.
    """
    s = strip_word_suffix(stem)
    d1 = _extract_or_null(s, CLIP_TAIL, 1)
    b = _extract_or_null(s, CLIP_TAIL, 2)
    d2 = _extract_or_null(s, CLIP_TAIL, 3)
    return {
        "clip_id": F.concat(d1, F.lit("_"), d2),
        "trip_id": d1.try_cast("bigint"),
        "start_frame": d2.try_cast("bigint"),
        "has_b": F.when(d1.isNotNull(), b == F.lit("b")),
    }


def video_clip_id(stem: str | Column) -> Column:
    """Clip id at the end of a video stem: D1_D2 or D1_bD2, with the b removed."""
    s = _c(stem)
    pattern = r"([0-9]+)_b?([0-9]+)$"
    return F.when(
        s.rlike(pattern),
        F.concat(F.regexp_extract(s, pattern, 1), F.lit("_"), F.regexp_extract(s, pattern, 2)),
    )


def sample_id_of_video(filename: str | Column) -> Column:
    """Clip id of an annotated video file name ('1001_b300.mp4' -> '1001_300')."""
    s = _c(filename)
    return F.when(
        s.rlike(VIDEO_SAMPLE),
        F.concat(F.regexp_extract(s, VIDEO_SAMPLE, 1), F.lit("_"), F.regexp_extract(s, VIDEO_SAMPLE, 2)),
    )


def start_frame_of_document(name: str | Column) -> Column:
    """Signed start frame of an export document name; 0 when the name has none.

    The long, dated form is tried first, then the short form at the start of
    the name: '20200101_0007_1001_b300' -> 300, '1001__300' -> 300,
    '1001_-30' -> -30, 'notes' -> 0.
    """
    s = _c(name)
    long_form = _extract_or_null(s, LONG_START, 1).try_cast("bigint")
    short_form = _extract_or_null(s, SHORT_START, 1).try_cast("bigint")
    return F.coalesce(long_form, short_form, F.lit(0).cast("bigint"))


def split_delivered(file: str | Column) -> dict[str, Column]:
    """trip_label_share and start_frame of a delivered epoch name '<share>_<start>'."""
    f = _c(file)
    return {
        "trip_label_share": F.regexp_replace(f, START_TAIL, ""),
        "start_frame": _extract_or_null(f, START_TAIL, 1).try_cast("bigint"),
    }


def sample_parts(sample_id: str | Column) -> dict[str, Column]:
    """trip_id and start_frame of a clip id 'D1_D2'."""
    s = _c(sample_id)
    return {
        "trip_id": F.split_part(s, F.lit("_"), F.lit(1)).try_cast("bigint"),
        "start_frame": F.split_part(s, F.lit("_"), F.lit(2)).try_cast("bigint"),
    }
