"""Structured Streaming jobs: publishing, the decoded article table and live counts."""
