"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame, and
``rowsmith.llm.queries`` applies each of them to whole tables.
"""
