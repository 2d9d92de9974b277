"""starmart: raw files to checked, query-ready tables with Spark.

Subpackages:

* ``specs`` - declared table shapes and positional conforming.
* ``functions`` - column expressions shared by the jobs.
* ``sources`` - readers for Parquet, CSV, JSON, whole text files and SAS files.
* ``operators`` - DataFrame transforms, quality gates and the warehouse loader.
* ``plans`` - jobs of (spark, data root) and the SQL stating their results.
* ``streaming`` - Structured Streaming jobs over arriving log files.
"""

__version__ = "0.1.0"
