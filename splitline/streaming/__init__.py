"""Streaming jobs that keep tables up to date during a race.

Each job is a `LiveJob` with a `stream_...(spark, data_dir, out_dir)` function that processes all available
data and returns the result. Calling it again with the same `out_dir` resumes from the streaming checkpoint.
"""
