"""tablens: profile, type and compare the columns of large collections of messy tables on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in functions, so one plan serves one table or a folder of thousands.

Packages:

- ``sources``   readers for tables, folder listings, manifests and boundary features
- ``functions`` column expressions: safe readings, semantic detectors, projections
- ``operators`` relational building blocks: cells, statistics, top-k, detectors, disparity
- ``plans``     composed jobs over a data folder (``job(spark, data_dir)`` callables)
- ``streaming`` incremental versions of the profiling and rate jobs
- ``sinks``     JSON Lines and CSV writers with explicit save modes
"""

__version__ = "0.1.0"
