"""Readers, writers and declared schemas of the clinical tables."""
