"""Models trained on a store's order history."""
