"""Structured Streaming versions of the batch loads.

Every job takes a warehouse and a streaming DataFrame, and returns a configured ``DataStreamWriter``
for ``sinks.start`` or ``sinks.run_until_caught_up``. Its checkpoint is stored alongside its table, so a
restarted job resumes where it stopped. Append jobs commit each micro-batch exactly once; the others
upsert absolute values rather than increments, so replaying a micro-batch is idempotent.
"""
