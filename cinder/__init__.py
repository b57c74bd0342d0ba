"""cinder: analytics jobs over tables, text, streams and graphs, written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers and writers (Parquet tables, CSV exports, text lines).
* ``functions`` -- column expressions (tokenizers, number parsing, vector distances).
* ``operators`` -- DataFrame-to-DataFrame building blocks (relational, text, numeric,
  graph, iterative graph algorithms, machine learning).
* ``streaming`` -- Structured Streaming sources and per-batch jobs.
* ``plans``     -- the named queries: operators bound to the tables they read.
"""

__version__ = "0.1.0"
