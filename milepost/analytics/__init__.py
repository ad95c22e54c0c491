"""Traffic and text analytics, implemented as DataFrame transformations."""
