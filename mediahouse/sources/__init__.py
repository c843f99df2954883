"""Declared schemas, table readers and writers, and the publish layer."""
