"""Operators that prepare text for training language models: filtering, deduplication, mixing and encoding.

All operators follow these conventions. See each operator's docstring for details.

- Ids are integers and may be null or duplicated. Rows with the same id and text get the same result.
- Null text is treated as an empty string.
- When extra columns are passed through, an output column replaces any input column of the same name.
"""
