"""Station-level and regional climate statistics."""
