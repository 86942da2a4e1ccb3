"""tidewater: keyed event processing on Spark DataFrames.

Parsing, routing, joins, running aggregates, time/session/count windows,
late-data rules, repartitioning, file and Kafka input, and file, Kafka,
JDBC and custom output, written as plain ``DataFrame -> DataFrame``
functions that work on batch tables and, where Spark allows, on
Structured Streaming input.

Subpackages:

* ``functions``  -- column expressions (line parsing, tokenizing, decoding)
* ``operators``  -- DataFrame operators (transforms, joins, running
  aggregates, windows, late-data rules, partitioning, task lifecycle)
* ``sources``    -- table, text-file, line-stream and Kafka readers
* ``sinks``      -- file, Kafka, JDBC and user-defined writers
* ``streaming``  -- results carried between micro-batches and the job runner
* ``plans``      -- the ready-made jobs, one function per job
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

# Functions and classes of this package that run inside tasks (task
# lifecycle hooks, user sinks, per-window code) are shipped by value, so
# executors do not need the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
