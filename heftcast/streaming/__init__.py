"""Structured Streaming jobs that share their calling convention and operators with the batch jobs.

By default, a job processes all available input files, stops, and returns its output table. Running
it again with the same `output` resumes from its checkpoint. Use `StreamSettings` to run it
continuously instead.

Late data is never dropped, and no job uses Spark's state store. State is persisted in changelog
tables, and each micro-batch reads only the partitions it affects.
"""
