"""Structured Streaming jobs. Each resumes from its checkpoint, processes all available input, then stops."""
