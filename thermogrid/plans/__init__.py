"""Batch jobs. Each composes operators, writes to a lake and is safe to rerun after an interruption."""
