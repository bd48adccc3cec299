"""Structured Streaming versions of the incremental jobs.

The lake is read as a file stream: each landed day partition becomes part of
a micro-batch.  Keyed tables (registry, labels, features, summaries) are
merged per micro-batch in ``foreachBatch`` into versioned state tables whose
new versions are committed under the micro-batch id, so a batch replayed
after a failure changes nothing (see :mod:`churnlake.streaming.state`).
"""
