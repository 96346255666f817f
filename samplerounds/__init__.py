"""Ingest labelled images into chunk files and train networks with per-round model averaging."""

__version__ = "0.1.0"
