"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies them to the corpus tables.
"""
