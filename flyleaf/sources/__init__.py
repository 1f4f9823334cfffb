"""Readers, writers and persisted tables."""
