"""Tables kept current from feeds read as streams.

Each job reads a landed feed with Structured Streaming and, per micro-batch,
upserts the batch into date-partitioned state tables in an output folder
(``foreachBatch``). The upsert keeps the newest version of every key, so the
result does not depend on how rows are batched or in which order fetches
arrive, and replaying a batch after a failure changes nothing. The stream's
checkpoint sits beside the tables: running a job again on the same folder
resumes where it stopped without reading a file twice.
"""
