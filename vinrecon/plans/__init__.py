"""Whole runs composed from the operators: reconciliation, the customer profile and the audit report."""
