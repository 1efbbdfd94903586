"""Spark jobs that load, grade and report on the readings of an air-quality network."""
