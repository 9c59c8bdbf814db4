"""Preparation of text corpora for language-model training: deduplication, decontamination,
quality and language models, token counts, packing, sharding and URL filters."""
