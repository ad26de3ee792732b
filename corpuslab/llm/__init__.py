"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to whole tables.
"""
