"""Structured Streaming versions of the loads and facts.

Sources are folders that files land in; every job runs with a checkpoint
folder, so a stopped job restarts from its last committed batch. Running
totals live in the tables themselves: each batch's lines are added to the rows
they belong to by a ``foreachBatch`` sink that knows the batches it has already
written, so nothing is lost or counted twice when a batch is replayed.
"""
