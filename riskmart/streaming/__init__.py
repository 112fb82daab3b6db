"""Structured Streaming jobs that incrementally maintain the same results as the batch jobs.

No job sets a watermark, so late-arriving rows always count towards their own month. Each job resumes from its
checkpoint in the data mart, and results do not depend on arrival order, batch size or restarts.
Each job returns its running query. By default the query processes the available data and stops; with
``every="1 hour"`` it keeps running at that trigger interval.
"""
