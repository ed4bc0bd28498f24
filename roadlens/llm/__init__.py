"""Operators for preparing language-model training data on Spark.

Each module holds one operator that takes DataFrames and returns DataFrames;
:mod:`roadlens.llm.queries` applies them to the tables of a folder.  Nothing
outside this subpackage imports it.
"""
