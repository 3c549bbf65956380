"""Readers and writers for stored tables, landed responses and relational databases."""
