"""Repeatable synthetic tables generated with built-in DataFrame expressions."""
