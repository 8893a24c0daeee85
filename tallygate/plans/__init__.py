"""Business logic for orders and payments, expressed as DataFrame transformations."""
