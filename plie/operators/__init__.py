"""Reports, listings, change batches, counters and audits over the academy's tables."""
