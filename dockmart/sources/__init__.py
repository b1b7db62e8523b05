"""Inputs and stored tables: landed bodies, snapshot folders, JDBC, versioned Parquet."""
