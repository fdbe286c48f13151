"""Structured Streaming jobs: the batch operators run on unbounded input,
with checkpointed state so a restart resumes where the last run stopped."""
