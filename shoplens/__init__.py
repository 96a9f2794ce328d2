"""shoplens: clickstream, ad-stream and text analytics for an online shop, built on Spark.

The package is organised by layer:

* ``sources``   - reading and writing tables (Parquet, text, Avro, JSON documents, JDBC, message streams)
* ``functions`` - column expressions shared by many jobs (time keys, ratios, JSON parameters, packed records)
* ``operators`` - DataFrame-to-DataFrame building blocks (session roll-up, reports, merges, keyed logs, text)
* ``plans``     - whole jobs that read the shop's tables and return a result DataFrame
* ``streaming`` - the real-time ad-click job on Structured Streaming
"""

__version__ = "0.1.0"
