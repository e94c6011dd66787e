"""Streaming jobs. None uses a watermark, because late data must never be dropped.

Each function returns a configured writer. The caller sets the trigger and starts the query. A
restarted job resumes from the checkpoint in its folder.
"""
