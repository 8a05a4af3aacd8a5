"""Test helpers: data builders, pure-Python reference implementations of the jobs, and assertions."""
