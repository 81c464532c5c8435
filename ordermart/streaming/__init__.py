"""Structured Streaming jobs that update stored tables incrementally.

Late data is never dropped, so the jobs set no watermark and their state grows with the number
of keys. Results don't depend on micro-batch boundaries, arrival order or restarts.
"""
