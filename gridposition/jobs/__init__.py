"""Batch jobs that write to an output directory and can be safely rerun after an interruption."""
