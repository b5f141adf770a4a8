"""Tests for the corpus operators. All texts, chats, pages and vectors in them are synthetic."""
