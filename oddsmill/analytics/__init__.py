"""Analytics on the stored trades: prices, volumes, positions, wallet networks and models."""
