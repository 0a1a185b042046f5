"""Tests for the corpus operators. All texts, names, addresses, numbers and credentials in them are synthetic."""
