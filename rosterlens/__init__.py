"""rosterlens: value, rank and segment tables of entities on Spark.

The package turns a raw, wide roster of players (or any table of entities)
into a prepared table and answers questions about it with DataFrame
operators: money texts become euros, measures are min-max scaled, the
strongest correlate of market value is found, means are taken per group,
the best and worst rows of each group are kept with ties, and the top
cohort is segmented with k-means. Everything runs as Spark SQL / MLlib
plans; besides collected results, only fitted parameters (a handful of
numbers) and size-checked broadcast tables pass through the driver.

Layout:

* ``sources``   declared schemas, readers and committed table storage
* ``functions`` column expressions (money parsing, scaling, distances)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     the roster analyses composed from the operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.3.0"
