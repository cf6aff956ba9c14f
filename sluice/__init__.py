"""sluice: ingestion and enrichment jobs written as Spark DataFrame plans.

The package is a set of plain functions that take and return DataFrames:

* ``sources``   - readers for text, CSV, JSON, Avro, Parquet, SQL and message streams
* ``functions`` - column expressions (tokenizing, time formats, hashing, JSON, CSV fields)
* ``operators`` - DataFrame -> DataFrame steps (lookup state, as-of enrichment, dedup,
  dense ids, newest-wins cells, word counts, sketches)
* ``sinks``     - table writers with explicit create / append / overwrite rules
* ``streaming`` - Structured Streaming jobs built from the same operators
* ``plans``     - complete jobs over a folder of input tables
"""

__version__ = "0.1.0"
