"""Structured Streaming jobs: incremental panel ingest and streamed trend models.

Every query has a checkpoint under its output folder, so a stopped job resumes
where it left off; drivers pass ``available_now=True`` to process what is
there and stop, or a processing-time trigger to keep running.
"""
