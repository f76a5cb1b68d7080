"""Structured Streaming jobs over landing folders. Each publishes every batch exactly once and resumes on restart."""
