"""Tests for the corpus operators. All texts, pages, chat turns and credentials are synthetic."""
