"""Readers and writers for files, catalog tables and model registry tables."""
