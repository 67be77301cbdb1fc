"""Structured Streaming jobs over the two topics and the request files.

Sources are Kafka topics or, offline, file streams of records in Kafka layout.
Every query has its own checkpoint in the lakehouse, so a restart resumes where
it stopped and a rerun of the same input adds nothing.  ``availableNow`` runs
catch up on all available input and stop, which is how batch-style schedules and
the tests drive them.
"""
