"""Structured Streaming jobs that incrementally update tables from messages, replies and vectors."""
