"""The staging queue: validation and analysis of incoming orders, and test load generation."""
