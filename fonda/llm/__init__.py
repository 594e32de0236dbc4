"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, token counting, packing and chat rendering."""
