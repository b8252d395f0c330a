"""Jobs that turn raw web-style text documents into training data for language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables (``documents``, ``benchmark``, ``labels``):
filtering by quality, near-duplicate and repeated-passage removal, benchmark
decontamination, secret scans, mixing, sharding, token files and token counts.
"""
