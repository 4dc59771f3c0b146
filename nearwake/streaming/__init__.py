"""Streaming jobs that monitor an input directory and update tables incrementally.

Reports can arrive hours late and must still be included, so most of these jobs use no watermark.
Instead, they store state in Parquet tables partitioned by event time, and each micro-batch
recomputes only the affected periods. Micro-batches are idempotent, so restarting from a checkpoint
neither loses nor duplicates rows. Each output directory must be used with a single checkpoint.
"""
