"""Readers: source extracts, relational databases and exported snapshot files."""
