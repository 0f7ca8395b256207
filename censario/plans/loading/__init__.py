"""Set up the warehouse and load the feeds into it."""
