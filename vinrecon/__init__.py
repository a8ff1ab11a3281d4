"""vinrecon: reconcile a vehicle-sale survey feed against a delivery register, on Spark.

The library is a set of DataFrame -> DataFrame operators and Column -> Column rules:

* ``functions``  cleansing rules as native Column expressions (text, names, phones, dates, consent);
* ``operators``  feed normalisation, the delivery split, backlog state, master-data joins and data-quality checks;
* ``plans``      whole runs: reconciliation over one or many feed files, the customer profile and the audit report;
* ``streaming``  Structured Streaming versions of ingestion and reconciliation;
* ``sources``    table, CSV and JDBC readers and writers;
* ``jobs``       ready-made jobs of ``(spark, tables_dir)`` over a folder of Parquet tables.
"""

__version__ = "0.1.0"
