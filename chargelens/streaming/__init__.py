"""Structured Streaming jobs. Each takes a streaming DataFrame and returns a writer, ready to start.

Every job checkpoints to the warehouse and writes idempotently, so a restart causes neither data loss nor
duplicates. No job uses a watermark, because lines can arrive weeks late and must still be processed.
"""
