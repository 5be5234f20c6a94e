"""Structured Streaming jobs: the live trade relay, fetch ingest with dedup, minute bars.

Every job checkpoints its progress, so a stopped job restarts where it left off. The relay's
file sink commits through its own log (exactly once); ingest merges each micro-batch by key, and
the bar job writes each micro-batch's part of the bars to its own ``batch_id=<n>`` folder.
"""
