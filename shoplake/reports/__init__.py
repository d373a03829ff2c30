"""Read-only analyses of the feeds, orders, products and traffic."""
