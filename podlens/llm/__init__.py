"""Preparing text corpora for language-model training: deduplication, decontamination,
tokenization, page extraction, classifiers, secret scans, chat formatting and web archives."""
