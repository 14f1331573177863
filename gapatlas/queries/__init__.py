"""One function per business question, each taking a session and an input folder.

A query that has an ``output_dir`` publishes its table there, or in scratch space if none is given,
and returns the stored rows. ``sql/`` states the same results in plain SQL, for the tests.
"""
