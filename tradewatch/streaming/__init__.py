"""Structured Streaming jobs.

Each function defines a query and returns its writer, with the sink and checkpoint configured. Pass
writers to `run` to process the available data or to run continuously. When restarted with the same
paths, a job resumes from its checkpoint without losing or duplicating rows.
"""

from tradewatch.streaming.runner import run

__all__ = ["run"]
