"""Readers and writers: landed tables, CSV histories, JDBC, partitioned stats, API fetch."""
