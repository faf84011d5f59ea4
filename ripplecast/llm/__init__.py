"""Operators that turn raw documents into training data for language models.

Each module implements one operator; ``queries`` applies them to the standard tables. The rest of
the library does not depend on this package.
"""
