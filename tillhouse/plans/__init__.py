"""The retail data model: silver and gold tables defined as DataFrame transformations."""
