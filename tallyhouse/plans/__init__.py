"""Jobs that chain operators and publish the resulting tables to a warehouse."""
