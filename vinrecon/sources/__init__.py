"""Readers and writers: Parquet and catalog tables, JDBC, the ';' feed file, backups and the report."""
