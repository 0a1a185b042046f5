"""Incrementally maintained result tables.

Each ``add_to_*`` function merges previously unprocessed rows into a stored table within the caller's
transaction, overwriting only the affected partitions. Rows may arrive out of order and arbitrarily late: the
table always equals a full recomputation. Batch refreshes and streaming jobs share these functions.

State, such as which users were already active on a day, is kept in separate tables and committed with the
result. Because lateness is unbounded, this state cannot expire. Storing it in tables at least allows reads
to be pruned to the days affected by the new rows.
"""
