"""Operators that turn raw documents, pages, embeddings and conversations into language-model training data."""
