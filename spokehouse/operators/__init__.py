"""Reusable DataFrame operators for models and reports."""
