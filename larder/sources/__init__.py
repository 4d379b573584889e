"""Readers and writers: tables, landed feed files, JDBC and workbooks."""
