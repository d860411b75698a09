"""Dataset plans: the inventory, lookups, footprint, reports and checks."""
