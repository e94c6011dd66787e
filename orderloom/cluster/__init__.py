"""Cluster utilities: session setup, shared storage and concurrent actions."""
