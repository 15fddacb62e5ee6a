"""Readers, writers, schemas and storage helpers."""
