"""Readers and writers: lake tables, JDBC sources, workbooks, catalog JSON."""
