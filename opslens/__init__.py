"""opslens: Spark-native analytics for monitoring operations.

The package turns monitoring snapshots (event logs, problems, triggers, items,
hosts, maintenances), planned-work spreadsheets, directory dumps, template
exports and landed alert/trap/receipt messages into DataFrame jobs:

* ``sources``   - declared schemas, table readers, landed-file parsers, sinks
* ``functions`` - column helpers (code tables, wall-clock time, text rules)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - whole jobs of ``(spark, base_dir)`` that read tables and
                  compose operators
* ``streaming`` - Structured Streaming forms of the message and event jobs
"""
