"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Each job processes all available data and returns its output table. Restarting with the same
``output_dir`` resumes from the checkpoint. Set ``every`` to a trigger interval, such as
``"1 minute"``, to keep the job running.

By default there is no watermark: late rows are always processed, so Spark's state store retains
every event ID. Set ``max_delay``, such as ``"30 days"``, to evict older state and drop rows that
arrive behind the watermark.
"""
