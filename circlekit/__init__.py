"""circlekit: friendship-graph and business-review analytics on Spark.

Every job is a lazy function from DataFrames to a DataFrame, built from
Spark's own operators so that Catalyst can push filters into the scans,
prune columns and pick join strategies.  The caller owns the SparkSession.

Sub-packages:

* ``sources``   -- declared schemas, table loaders, text readers and sinks
* ``functions`` -- column expressions shared by the jobs (cleaning, parsing)
* ``operators`` -- the analytic jobs over the graph and the review site
* ``plans``     -- the same questions as parameterised Spark SQL
* ``streaming`` -- incremental versions over Structured Streaming
"""

__version__ = "0.1.0"
