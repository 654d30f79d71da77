"""Structured Streaming jobs that keep bronze and gold fund tables current
as report files land. Each is restartable from its checkpoint."""
