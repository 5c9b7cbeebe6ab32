"""Structured Streaming versions of the batch jobs.

Pages and records can arrive days late and must still be processed, so no job drops rows behind a watermark.
State that grows with the fleet is kept in stored tables rather than in executor memory.
"""
