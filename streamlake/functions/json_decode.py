"""Decoding JSON text lines into typed records.

``decode_lines`` gives, for a table of text lines, exactly the rows Spark's
line-delimited JSON reader gives for a file holding those lines, in PERMISSIVE
mode with a user schema and without a corrupt-record column:

* a blank line (only spaces, tabs, CR or LF) gives nothing, and so does ``[]``;
* a top-level array gives one record per element, numbered from 1;
* an object gives one record from the object the line starts with; text after
  it is ignored;
* anything else (cut-off objects, fragments of pretty-printed JSON, bare
  scalars, broken arrays) gives one record with every field null;
* a field whose value does not fit its type is null and the others survive.

Parsing stays inside the JVM: ``from_json`` with an array schema accepts both an
array and a single object, so one parse per line covers every shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlake.schemas import RECORD_OPTIONS, RECORD_SCHEMA

# JSON white space; a line made only of these holds no value at all.
_BLANK_LINE = r"^[ \t\r\n]*\z"


def parse_records(line: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """The line parsed as an array of records; null when it is blank or not valid JSON."""
    return F.from_json(line, T.ArrayType(schema), RECORD_OPTIONS)


def records_of(line: Column, parsed: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """The records a line decodes to, given its parse: empty for blank lines, one all-null
    record for text that does not parse."""
    empty = F.array().cast(T.ArrayType(schema))
    all_null = F.array(F.lit(None).cast(schema))
    return F.when(line.rlike(_BLANK_LINE), empty).when(parsed.isNull(), all_null).otherwise(parsed)


def record_array(line: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """The records a line decodes to, as an array (empty for blank lines)."""
    return records_of(line, parse_records(line, schema), schema)


def decode_lines(
    lines: DataFrame,
    line_col: str = "line",
    schema: T.StructType = RECORD_SCHEMA,
    keep: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per decoded record: the kept columns, ``elem_no`` and the schema's fields.

    ``keep`` defaults to every column of ``lines`` except the text itself.
    """
    keep = [c for c in lines.columns if c != line_col] if keep is None else list(keep)
    # Parse in a projection of its own so each line is parsed once.
    parsed = lines.select(*keep, F.col(line_col).alias("_line"), parse_records(F.col(line_col), schema).alias("_parsed"))
    recs = records_of(F.col("_line"), F.col("_parsed"), schema)
    exploded = parsed.select(*keep, F.posexplode(recs).alias("_pos", "_rec"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("elem_no"),
        *[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields],
    )


_ARRAY_LINE = r"^[ \t\r\n]*\["


def top_level_keys(line: Column) -> Column:
    """Per decoded object of a line, its top-level keys as written; null for invalid JSON.

    An array line gives one key list per element, an object line one list (of
    the object the line starts with).  Unlike a struct schema, a map schema is
    not applied to a lone object through an array, so the two shapes are
    parsed separately.
    """
    text = T.MapType(T.StringType(), T.StringType())
    as_array = F.from_json(line, T.ArrayType(text), {"mode": "PERMISSIVE"})
    as_object = F.from_json(line, text, {"mode": "PERMISSIVE"})
    return F.when(line.rlike(_ARRAY_LINE), F.transform(as_array, lambda m: F.map_keys(m))).when(
        as_object.isNotNull(), F.array(F.map_keys(as_object))
    )
