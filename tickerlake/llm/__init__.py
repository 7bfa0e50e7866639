"""Operators that prepare text, chat and vector tables as language-model training data."""
