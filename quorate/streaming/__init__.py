"""Tables kept up to date by Structured Streaming.

Each job is a class whose ``writers`` take streaming DataFrames and can be started with any trigger, and whose
``read`` returns the table's current contents. Progress is checkpointed in the job's output folder. Writes are
idempotent: each is keyed by batch ID, so a batch replayed after a restart overwrites its earlier output.
"""
