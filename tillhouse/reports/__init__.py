"""Business reports over the silver and gold tables."""
