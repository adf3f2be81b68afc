"""Structured Streaming jobs that update tables as deliveries arrive in a landing directory."""
