"""Order-lifecycle analytics on Spark.

Orders move New -> EggIsReady -> Shipped -> Delivered and are carried by couriers
to locations that need a route.  The package turns the order, courier and route
logs into current-state tables, live reports, start-to-finish durations and
capacity-limited dispatch rounds, in batch and with Structured Streaming.

Layout:

* ``sources``   - reading logs and raw keyed records, codecs, report sinks
* ``functions`` - column expressions shared by the jobs
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs over a folder of tables
* ``streaming`` - the same jobs on unbounded input
"""

__version__ = "0.1.0"
