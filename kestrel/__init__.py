"""kestrel: batch and streaming analytics for ratings, text and graph data on Apache Spark.

Every operator is a plain function over DataFrames built from Spark's own expressions, so
Catalyst plans it and the same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` -- column expressions (tokenizer patterns, money rounding, calendar helpers).
* ``sources``   -- readers that turn raw files or raw-line tables into typed DataFrames.
* ``operators`` -- DataFrame-to-DataFrame building blocks (statistics, similarity, text, graph).
* ``plans``     -- end-to-end jobs over a folder of tables, including the ones that write output.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep results current.
"""

__version__ = "0.1.0"
