"""Preparing text corpora for language-model training: filtering, deduplication, scoring, mixing and tokenising."""
