"""Operators that turn a table of documents into language-model training data.

Each module holds one operator; :mod:`tablewatch.llm.queries` applies them with
their production parameters to a folder of tables.
"""
