"""Retail demand analytics on Spark.

Daily sales per store and product family are enriched with store
attributes, scoped holidays, oil prices and transaction counts; audited,
cleaned and profiled; summarised along the country > state > city > store
hierarchy; and backtested against a family of forecasting models, one
series per store, all as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- typed readers, ingestion with quarantine, JDBC extract.
* ``functions`` -- column expressions (calendar, metrics) and join sizing.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming variants of the enrichment and totals.
"""

__version__ = "0.2.1"
