"""Structured Streaming versions of the stateful jobs.

Each stream reads a table's extract files as they arrive in a folder
(``<table>.parquet`` or ``<table>-<part>.parquet``), keeps its state in the
checkpoint folder, and writes every micro-batch into its own
``batch_id=<n>`` folder of the sink; a replayed batch overwrites its own
folder, so a restart neither loses nor repeats output.  The current
result is the latest row per key across batches (``latest``).
"""
