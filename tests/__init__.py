"""Tests for the gaugelake package."""
