"""Structured Streaming jobs that incrementally update tables as new files arrive.

The ``sql`` folder contains reference queries that the tests use to verify each job's final result.
"""
