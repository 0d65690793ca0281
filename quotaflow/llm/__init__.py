"""Training-data operators: archives, quality, duplicates, contamination, packing.

Each module holds one operator with its own general interface;
``quotaflow.llm.datasets`` applies them to the tables of a data folder.
"""
