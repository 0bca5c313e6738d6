"""Structured Streaming jobs that resume from checkpoints and handle replayed micro-batches idempotently."""
