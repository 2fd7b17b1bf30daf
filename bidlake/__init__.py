"""bidlake: hourly ad-exchange ETL on Spark DataFrames.

The package turns raw request, bid, delivery and ad-server logs into daily
deal-performance aggregates, keeps those aggregates correct through
incremental hourly loads, reruns and late data, derives experiment
assignments, gates loads on data completeness, checks data quality and
applies retention rules.

Layout:

* ``sources``   -- declared table schemas, readers and partitioned table sinks.
* ``functions`` -- column expressions: batch tags, timestamp parsing, JSON fields.
* ``operators`` -- reusable DataFrame operators: filters, joins, aggregates,
  table maintenance and data-quality checks.
* ``plans``     -- the end-to-end jobs built from the operators.
* ``streaming`` -- Structured Streaming forms of the hourly jobs.
"""

__version__ = "0.1.0"
