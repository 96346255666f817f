"""Readers and writers for tables, chunk files and saved models."""
