"""Structured Streaming versions of the polling loads."""
