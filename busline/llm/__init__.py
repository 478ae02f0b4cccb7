"""Operators for preparing language-model training data: text, chats, archives and embeddings."""
