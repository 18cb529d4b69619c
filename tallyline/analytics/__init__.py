"""Feed and messaging metrics, implemented as DataFrame transformations."""
