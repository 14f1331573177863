"""Structured Streaming jobs that incrementally update tables between the weekly builds."""
