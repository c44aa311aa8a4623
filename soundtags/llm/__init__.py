"""Corpus preparation for language-model training: scoring, de-duplication,
personal-data tagging, mixing, sharding, search and tokenisation of text."""
