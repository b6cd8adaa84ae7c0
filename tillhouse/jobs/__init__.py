"""Scheduled jobs: bronze loads, the silver and gold layers, and the end-to-end refresh."""
