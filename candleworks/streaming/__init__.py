"""Structured Streaming jobs: feed normalizer, lake landing with commits, staging upserts."""
