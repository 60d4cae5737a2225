"""Preparing text, embeddings and chats for language-model training, as Spark jobs."""
