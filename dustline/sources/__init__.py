"""Readers and writers for input tables, export directories, server responses, CSV and the store."""
