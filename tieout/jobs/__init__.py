"""Batch jobs that read folders and write tables or reports. Each can be rerun, including after an interruption."""
