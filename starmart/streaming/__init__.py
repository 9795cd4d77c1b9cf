"""Structured Streaming jobs that incrementally update stored results.

Each job has its own directory for its checkpoint and output. ``start`` processes the available
data and stops, or keeps running if given a trigger interval (``every``). A restarted job resumes
from its checkpoint. No job sets a watermark, because late data must never be dropped.
"""
