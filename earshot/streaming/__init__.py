"""Structured Streaming jobs that incrementally update stored results.

Each job takes a streaming DataFrame from any source, with the operators' generic column names.
"""
