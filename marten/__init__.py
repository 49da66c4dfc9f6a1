"""marten: member-warehouse and event-stream analytics on Spark DataFrames.

Subpackages:

* ``functions`` -- ``Column -> Column`` helpers (JSON field rules, masking,
  money casts, string hashing and splitting, time helpers).
* ``sources`` -- readers for the raw tables, delimited text and
  message-shaped (topic) data, batch or streaming.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (deterministic row choice, skew-safe ordered scans, sliding-window panes,
  top-N, partition-replacing writers, snapshots).
* ``plans`` -- the jobs themselves: detail-table loads, the wide member
  table, the versioned payment history, warehouse reports, sensor queries,
  hot items and log intake.
* ``streaming`` -- Structured Streaming versions of the stream jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas maps and user functions) are
# shipped with their code, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
