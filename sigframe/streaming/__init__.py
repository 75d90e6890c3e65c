"""Structured Streaming ingestion of the signal log.

Documents land as files; the streams read them with the declared log
schema, in arrival order, and keep their progress in checkpoints so a
stopped query resumes where it left off.
"""
