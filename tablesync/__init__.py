"""tablesync: keep an analytical, month-partitioned sales table in step with an
operational source, using Spark DataFrames end to end.

The package is split by role:

* ``functions`` - column expressions: conforming raw values to stored types,
  business-key strings, cost sums and tolerance tests, refresh-state parsing.
* ``sources``   - readers with declared schemas, staging of snapshots as
  Parquet or delimited text, JDBC range reads and batched appends.
* ``operators`` - DataFrame -> DataFrame steps: enrichment, key diffs,
  the three sync flavours (insert-only, upsert, full refresh) and metrics.
* ``plans``     - whole jobs that read tables, write the month-partitioned
  store with a restartable publish, and the reconciliation reports.
* ``streaming`` - Structured Streaming jobs that apply arriving extracts
  in order, one extract per apply.
"""

from tablesync.spec import (
    KEY,
    LINE_COLUMNS,
    STORED_COLUMNS,
    TARGET_COLUMNS,
    SyncSpec,
)

__all__ = ["KEY", "LINE_COLUMNS", "STORED_COLUMNS", "TARGET_COLUMNS", "SyncSpec"]
