"""Structured Streaming versions of the request de-duplication, navigation fold and marks build."""
