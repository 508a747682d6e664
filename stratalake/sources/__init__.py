"""Data lake I/O: schemas, tables, bronze documents and the SQL catalog."""
