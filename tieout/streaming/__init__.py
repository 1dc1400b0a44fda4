"""Streaming jobs that audit postings as they arrive, with exactly-once output across restarts.

No watermarks are used: a posting that arrives months late is still included, as it is in the batch jobs.
"""
