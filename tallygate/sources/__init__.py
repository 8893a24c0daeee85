"""Readers and writers for input tables, CSV feeds, archived files and transactional tables."""
