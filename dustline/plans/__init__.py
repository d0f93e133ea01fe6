"""Idempotent batch jobs. Each takes paths and parameters and writes its output."""
