"""Object-name expressions for the lake listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A commit marker's whole name matches this pattern.
MARKER_PATTERN = "^.*folder_ts=.*_SUCCESS$"
MARKER_NAME = "_SUCCESS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_to_glob(root: str, name) -> Column:
    """Glob selecting a committed bucket's files: ``root`` + name without '_SUCCESS' + '*'."""
    name = _col(name)
    head = F.substring(name, F.lit(1), F.length(name) - F.lit(len(MARKER_NAME)))
    return F.concat(F.lit(root), head, F.lit("*"))


def bucket_label_from_object(name) -> Column:
    """Bucket label of an object under a ``folder_ts=<label>/`` segment, %3A decoded."""
    raw = F.regexp_extract(_col(name), r"(?:^|/)folder_ts=([^/]*)/", 1)
    return F.when(raw != F.lit(""), F.replace(raw, F.lit("%3A"), F.lit(":")))
