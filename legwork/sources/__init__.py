"""Readers, writers and row sources."""
