"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

Sessions can arrive weeks late, so the jobs use no watermarks and never drop late data.
"""
