"""The networks that tasks evaluate on their Arrow batches."""
