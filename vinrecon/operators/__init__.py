"""DataFrame -> DataFrame operators: feed handling, backlog state, master-data joins and data-quality checks."""
