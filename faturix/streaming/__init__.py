"""Structured Streaming jobs that keep output tables up to date.

These jobs don't use watermarks, because new statements routinely contain old purchase dates.
"""
