"""The warehouse jobs: read tables, run operators, publish."""
