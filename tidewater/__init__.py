"""tidewater: keyed event and log aggregation on Spark.

The same DataFrame functions run over stored topic dumps (batch) and over
Structured Streaming sources.  Sub-packages:

- ``sources``   read topic dumps and consumer offsets, decode and dedupe records
- ``functions`` column expressions: strict JSON payloads, word tokens, encodings
- ``operators`` windows, per-partition stream time, ordered reductions, top-k
- ``plans``     the jobs, each a function of ``(spark, tables_dir)``
- ``streaming`` the continuous forms of the jobs, with checkpointed restarts
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
