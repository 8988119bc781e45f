"""Operators that turn raw web text into training data for language models.

Each module holds one operator on DataFrames of documents or pages;
:mod:`ratewise.llm.jobs` applies them to stored tables.
"""
