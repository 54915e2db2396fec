"""Structured Streaming versions of the jobs: watermarked, checkpointed, append-only.

Operators here turn a streaming DataFrame into another; ``runner`` starts them against a
topic folder (or Kafka) with a checkpoint so that a stopped job resumes where it left off
without losing or repeating output."""
