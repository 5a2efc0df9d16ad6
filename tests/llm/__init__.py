"""Tests for the corpus operators. All texts, chat turns and insults in them are synthetic."""
