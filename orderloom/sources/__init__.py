"""Readers and writers for shop tables, databases, feed files and versioned state tables."""
