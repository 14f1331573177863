"""Pipelines that compose operators to turn an input directory into persisted tables."""
