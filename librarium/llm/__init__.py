"""Preparation of training text: filters, near-duplicates, mixing and output files.

Each module holds one operator as functions over DataFrames; ``queries`` holds
the jobs that apply them to the tables in a folder. Nothing outside this
subpackage imports it.
"""
