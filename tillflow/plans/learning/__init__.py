"""Machine learning jobs that train on the purchase history."""
