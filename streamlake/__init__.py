"""streamlake: JSON landing-zone ingest and analytics on Spark.

Files land in watched folders; Structured Streaming decodes them against a fixed
four-field record schema, stamps and dates each row, and appends it to a
date-partitioned JSON table.  Around that pipeline the package exposes the
landing zone, the written output and the streams' own progress logs as
DataFrames, so they can be audited and analysed with ordinary Spark jobs.
"""

from streamlake.schemas import OUTPUT_SCHEMA, RECORD_SCHEMA

__all__ = ["OUTPUT_SCHEMA", "RECORD_SCHEMA"]
