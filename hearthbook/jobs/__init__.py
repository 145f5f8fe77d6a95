"""Batch jobs that write output: loads, imports, exports and published reports.

Every job is safe to rerun after an interruption, and none exposes partial output to readers.
"""
