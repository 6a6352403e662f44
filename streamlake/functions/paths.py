"""Path and offset text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_prefixes(path: Column) -> Column:
    """Every folder prefix of a path, each ending in '/', shortest first.

    ``s3a://b/in/x/f.json`` gives ``s3a://``, ``s3a://b/``, ``s3a://b/in/`` and
    ``s3a://b/in/x/``.  Joining these on a table of folders turns "which folder
    starts this path" into an equi-join.
    """
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
    )


def last_folder_name(description: Column) -> Column:
    """The last folder name inside a source or sink description.

    ``FileSink[s3a://bucket/output/meters/]`` gives ``meters``.
    """
    inner = F.regexp_extract(description, r"\[(.*)\]", 1)
    text = F.when(inner == "", description).otherwise(inner)
    trimmed = F.regexp_replace(text, "/+$", "")
    return F.element_at(F.split(trimmed, "/"), -1)


def log_offset(offset_text: Column) -> Column:
    """The integer ``logOffset`` of a file source offset such as ``{"logOffset":12}``."""
    return F.get_json_object(offset_text, "$.logOffset").cast("bigint")
