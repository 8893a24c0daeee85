"""Structured Streaming versions of the quality gate's jobs.

Feed rows can arrive months late, so these jobs never use watermarks to drop late data.
"""
