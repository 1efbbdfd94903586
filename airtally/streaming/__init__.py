"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder. When restarted on that folder, it resumes
from the checkpoint without losing or duplicating input.
"""
