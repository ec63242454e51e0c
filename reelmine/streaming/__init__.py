"""Structured Streaming jobs that update tables incrementally.

Late data is never dropped, and every job can be restarted with the same output
directory without losing or duplicating rows.
"""
