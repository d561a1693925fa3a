"""Long-running jobs: Structured Streaming queries with checkpoints and sinks.

Every job writes through ``foreachBatch`` into a folder per micro-batch (or
overwrites a result table), so a batch retried after a failure replaces its
own output instead of adding to it, and a restart from the checkpoint
neither loses nor repeats batches.
"""
