"""riskloom: per-account risk features, scoring and factorization machines on Spark.

The package turns operation and transaction logs into one wide feature row per
account, trains boosted trees and factorization machines with MLlib, and
evaluates them with distributed ranking metrics.  Everything is expressed with
DataFrames so that Catalyst plans, prunes and partitions the work.

Subpackages:

* ``sources``   -- declared schemas, checked readers, ingestion with quarantine, sinks
* ``functions`` -- reusable ``Column`` expressions (times, composite keys, statistics)
* ``operators`` -- DataFrame-to-DataFrame operators (profiles, aggregates, windows,
  splits, encoders, metrics, models)
* ``plans``     -- end-to-end jobs taking ``(spark, base_dir)`` and returning a DataFrame
* ``streaming`` -- Structured Streaming and merge-based incremental jobs
"""

__version__ = "0.1.0"
