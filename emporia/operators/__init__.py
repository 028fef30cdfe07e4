"""Reusable DataFrame transforms shared by the warehouse jobs."""
