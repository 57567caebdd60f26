"""Screen-time analytics on Spark.

Turns logs of faces detected in sampled video frames into a fact table of
seconds on screen per person, season and episode, and builds quality checks,
reports and saved tables on top of it. Every job is a DataFrame plan: the
functions take DataFrames (or a session and paths) and return DataFrames.
"""

from screentime.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
