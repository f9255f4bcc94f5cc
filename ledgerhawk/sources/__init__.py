"""Readers and writers at the edges of the warehouse: tables, text files, workbooks, JDBC."""
