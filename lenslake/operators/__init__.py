"""DataFrame transformations.

The vector operators share two input schemas. *Entries* have a unique `key` and a `vector`. *Queries* have a
unique `query_id` and a `vector`. Other columns are passed through to the output.
"""
