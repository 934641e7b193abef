"""tidewater: Spark-native analytics for taxi trips and cluster telemetry.

Every public function takes and returns DataFrames (or a SparkSession plus
paths) and leaves planning to Catalyst.  Subpackages:

* ``sources``   readers and writers for the raw tables and report folders
* ``functions`` column-expression builders (log levels, labels, decoding)
* ``operators`` reusable DataFrame-to-DataFrame steps
* ``plans``     complete reports, searches, panels and rule checks
* ``streaming`` Structured Streaming forms of the continuous jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
