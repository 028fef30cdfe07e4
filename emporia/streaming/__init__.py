"""Structured Streaming jobs over the warehouse's day-partitioned tables.

Each stream reads a table folder file by file, in any order, and lands every
micro-batch with an idempotent, keyed upsert in ``foreachBatch``; the checkpoint
folder records which files and which state a batch consumed, so a restarted query
neither loses nor repeats input.
"""
