"""formlake: questionnaire analytics on Apache Spark.

Templates, submissions and their answers arrive as request documents and as two
event topics.  The package turns them into Bronze, Silver and Gold tables, checks
them against their contracts, keeps answer history and builds marts, dimensions
and model features.  Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so the same code serves batch and streaming
and Catalyst plans it end to end.

Sub-packages:

* ``functions`` - column expressions (UTF-8, JSON/variant, ids, time).
* ``sources``   - readers for the input tables and topics, and the lakehouse sinks.
* ``operators`` - the batch operators: layers, contract, history, marts, quality,
  dimensions, features, intake, forms and privacy.
* ``plans``     - whole jobs of the form ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs over the topics and request files.
"""

__all__ = ["schemas", "session"]
