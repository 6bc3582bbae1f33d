"""Jobs that load a snapshot and run operators: one per query, and the whole-log run."""
