"""Jobs that work out the books and load them into the warehouse, layer by layer."""
