"""Operators that prepare text, chats, web pages and embeddings for training language models.

They build on the library's general helpers; nothing else in the library depends on them.
"""
