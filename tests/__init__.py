"""Tests for the fundloom library."""
