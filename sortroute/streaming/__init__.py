"""Structured Streaming versions of the ingest, snapshot, routing and lookup jobs.

Every stream follows one pattern, chosen because results must not depend on
how rows are grouped into micro-batches and no late row may be dropped:
arriving rows are staged under the number of their micro-batch, the versions they can
affect (a batch, the runs from that batch on, an hour) are recomputed from
the staged state with the batch plans, and those versions are overwritten.
Progress lives in the query checkpoint, so a restart resumes after the last
committed micro-batch and rewrites nothing twice. No watermark is used.
"""
