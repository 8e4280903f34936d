"""Operators that prepare text corpora for training: search, language, quality, copies, tokens."""
