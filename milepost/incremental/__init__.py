"""Tables that are updated incrementally with each load."""
