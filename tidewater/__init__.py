"""tidewater: keyed event analytics on Spark.

Composable DataFrame operators for keyed sensor readings and text: parsing and
ingest, word counts, running per-key aggregates, count/time/session windows,
watermarks, timers and late data, plus file, message-topic and JDBC delivery.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and Spark distributes it; Python runs only in
the few folds that no built-in expression covers.
"""

__version__ = "0.1.0"
