"""Lazy, composable DataFrame transformations used by the queries and jobs."""
