"""Structured Streaming jobs.

Every ``start_*`` function takes its topics, an output directory and a checkpoint directory
(``progress``), and returns the running query. Restarting with the same directories resumes without
data loss or duplicates. ``every`` is a trigger interval such as ``"30 seconds"``; if omitted, the
query processes all available data and stops. A ``run_*`` function starts several queries and waits
for them to terminate.
"""
