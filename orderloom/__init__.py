"""Incremental order export and order analytics for key/value web shops, on Spark."""
