"""Reusable DataFrame operators shared by several jobs."""
