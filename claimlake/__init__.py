"""claimlake: prescription-claims data processing on Apache Spark.

The package turns landed pharmacy claims and their reference data into clean,
historised and reporting tables:

* ``functions``  column expressions for parsing dirty text (dates, money, integers),
  hashing and masking;
* ``sources``    readers for table folders, CSV landings, JSON lines, landed API pages,
  an HTTP page source, JDBC and shared external tables;
* ``sinks``      table writers (overwrite, append, staged replace) and JDBC reload;
* ``operators``  DataFrame -> DataFrame transforms: deduplication, cleansing,
  type 2 history, star schema, measures, marts, reconciliation, events, a reject model;
* ``plans``      composed loads that write bronze, silver and gold tables;
* ``streaming``  Structured Streaming jobs for adjudication events and fill files;
* ``jobs``       runnable jobs that read a folder of source tables.
"""

__version__ = "0.1.0"
