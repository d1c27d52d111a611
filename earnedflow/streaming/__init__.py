"""Structured Streaming jobs over the log as it lands.

Each job takes a streaming DataFrame of landed rows (any source: a folder of
landed files, a message bus), an output folder and a checkpoint folder.  Runs
are restartable: progress and aggregation state live in the checkpoint, and
every micro-batch writes to a folder named by its batch id, replaced if the
batch is run again, so a restart neither loses nor repeats a batch.
"""
