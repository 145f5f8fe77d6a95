"""Readers and writers for table files, CSV, JDBC, published directories and stored tables."""
