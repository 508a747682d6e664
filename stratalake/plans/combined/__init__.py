"""Reports that join earthquake regions to country-level indicators."""
