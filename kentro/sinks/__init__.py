"""Writers for text output, quarantined rows, iteration checkpoints and versioned tables."""
