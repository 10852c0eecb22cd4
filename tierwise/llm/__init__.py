"""Corpus jobs: preparing large text collections for language-model training."""
