"""Preparation of language-model training text: archives, filters,
deduplication, mixing, sharding, packing and chat formatting.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables. Functions that run in Python workers are imported there, so
the package has to be importable on the executors.
"""
